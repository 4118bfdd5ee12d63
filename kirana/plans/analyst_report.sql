-- The sales report, in Spark SQL. {sales} holds the store lines as loaded,
-- {order_lines} one row for each row_id, and {customers}, {orders} and
-- {products} the records extracted from them. {ranked_customers} ranks the
-- customer names by revenue, and {numbered_lines} numbers each name's lines from
-- the largest amount down. A "-- name:" line begins each statement. Amounts are summed as decimals, so sums do not depend on order.

-- name: loaded_rows
SELECT stack(4,
    'sales', (SELECT count(*) FROM {sales}),
    'customers', (SELECT count(*) FROM {customers}),
    'orders', (SELECT count(*) FROM {orders}),
    'products', (SELECT count(*) FROM {products})) AS (table_name, loaded);

-- name: gaps
SELECT count_if(customer_name IS NULL) AS no_customer,
       count_if(product_name IS NULL) AS no_product,
       count_if(sales IS NULL) AS no_amount
FROM {order_lines};

-- name: regions_and_categories
SELECT region, category, double(sum(CAST(sales AS DECIMAL(18, 4)))) AS revenue,
       double(avg(CAST(sales AS DECIMAL(18, 4)))) AS mean_line, sum(quantity) AS units
FROM {order_lines}
GROUP BY GROUPING SETS ((region), (category));

-- name: months
SELECT concat_ws('-', substr(order_date, 7, 4), left(order_date, 2)) AS month,
       double(sum(CAST(sales AS DECIMAL(18, 4)))) AS revenue
FROM {order_lines}
WHERE order_date IS NOT NULL
GROUP BY ALL;

-- name: order_sizes
SELECT lines_in_order, count(*) AS orders
FROM (SELECT count(*) AS lines_in_order FROM {order_lines} GROUP BY order_id)
GROUP BY ALL;

-- name: selected_lines
SELECT l.*, region <=> 'West' AS in_west, category <=> 'Technology' AS is_technology,
       coalesce(sales > 1000, false) AS is_large,
       coalesce(CAST(sales AS DECIMAL(18, 4)) * m.n > m.total, false) AS is_above_mean
FROM {order_lines} l
CROSS JOIN (SELECT sum(CAST(sales AS DECIMAL(18, 4))) AS total, count(sales) AS n FROM {order_lines}) m
WHERE region = 'West' OR category = 'Technology' OR sales > 1000 OR CAST(sales AS DECIMAL(18, 4)) * m.n > m.total;

-- name: products_by_revenue
SELECT product_name, double(sum(CAST(sales AS DECIMAL(18, 4)))) AS revenue
FROM {order_lines}
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, product_name
LIMIT 10;

-- name: customer_profiles
SELECT customer_id, customer_name, double(sum(CAST(sales AS DECIMAL(18, 4)))) AS revenue, max(sales) AS largest_line,
       count(DISTINCT order_id) AS orders, count(DISTINCT order_id) = 1 AS ordered_once
FROM {order_lines}
GROUP BY customer_id, customer_name;

-- name: customer_ranks
SELECT Sales_Rank AS place, customer_name, Total_Sales AS revenue, Sales_Rank <= 3 AS is_leading
FROM {ranked_customers};

-- name: lines_by_size
SELECT customer_name, Order_Number AS place, order_id, sales
FROM {numbered_lines};

-- name: smallest_customers
SELECT customer_name, Total_Sales AS revenue
FROM {ranked_customers}
ORDER BY revenue NULLS FIRST, customer_name
LIMIT 5;

-- A customer has a record for each address and spelling. Joined to them, its
-- lines count once for each record; "revenue" counts them once.
-- name: revenue_through_records
WITH sold AS (
    SELECT customer_id, sum(CAST(sales AS DECIMAL(18, 4))) AS revenue FROM {order_lines} GROUP BY customer_id
), named AS (
    SELECT customer_id, customer_name, count(*) AS records FROM {customers} GROUP BY customer_id, customer_name
)
SELECT customer_id, customer_name, records, double(revenue) AS revenue, double(revenue * records) AS joined_revenue
FROM named JOIN sold USING (customer_id);
