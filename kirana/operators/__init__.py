"""DataFrame-to-DataFrame building blocks: order lines (``lines``), grouped
totals and top-k (``aggregates``), sales reports (``reports``), customer
analytics (``customers``), entity tables (``entities``), skew-safe ranking
and numbering (``ranking``), catalog cleaning (``cleaning``) and profiling
reports (``profiling``)."""
