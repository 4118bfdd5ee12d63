"""Column expressions: exact money (``money``), price text to numbers
(``prices``) and month keys from order-date text (``dates``)."""
