, id_nodes AS (
    SELECT customer_id AS id,
        lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e,
        lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS f,
        lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS l,
        date_of_birth AS d
    FROM base_customers WHERE customer_id IS NOT NULL
),
email_hubs AS (SELECT e, min(id) AS hub FROM id_nodes WHERE contains(e, '@') GROUP BY e),
name_hubs AS (SELECT f, l, d, min(id) AS hub FROM id_nodes
              WHERE f IS NOT NULL AND l IS NOT NULL AND d IS NOT NULL GROUP BY f, l, d),
id_edges AS (
    SELECT n.id AS a, h.hub AS b FROM id_nodes n JOIN email_hubs h ON n.e = h.e WHERE n.id <> h.hub
    UNION ALL
    SELECT n.id, h.hub FROM id_nodes n JOIN name_hubs h ON n.f = h.f AND n.l = h.l AND n.d = h.d WHERE n.id <> h.hub
),
undirected AS (SELECT a, b FROM id_edges UNION SELECT b, a FROM id_edges),
walk(node, label) AS (
    SELECT a, a FROM undirected
    UNION
    SELECT u.b, w.label FROM walk w JOIN undirected u ON w.node = u.a
),
components AS (SELECT node, min(label) AS group_id FROM walk GROUP BY node)
SELECT node AS customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM components
