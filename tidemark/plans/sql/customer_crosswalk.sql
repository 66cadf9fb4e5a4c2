-- Distinct product instances that each customer folder shares with each subscription customer, and the best match.
WITH folders AS (SELECT DISTINCT customer_folder, product_instance_id FROM package_customer WHERE customer_folder IS NOT NULL),
shared AS (
    SELECT f.customer_folder, a.customer_cle_id, count(DISTINCT f.product_instance_id) AS n
    FROM folders AS f
    JOIN subscriber_instance AS i ON i.sdp_instance_id = f.product_instance_id
    JOIN subscriber_account AS a ON a.provisioning_account_id = i.provisioning_account_id
    WHERE a.customer_cle_id IS NOT NULL GROUP BY ALL
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY customer_folder ORDER BY n DESC, customer_cle_id) AS place,
           count(*) OVER (PARTITION BY customer_folder) AS candidates
    FROM shared
)
SELECT f.customer_folder, b.customer_cle_id, coalesce(b.n, 0) AS shared_instances,
       count(f.product_instance_id) AS folder_instances, coalesce(b.candidates, 0) AS candidates
FROM folders AS f LEFT JOIN best AS b ON b.customer_folder = f.customer_folder AND b.place = 1
GROUP BY f.customer_folder, b.customer_cle_id, b.n, b.candidates
