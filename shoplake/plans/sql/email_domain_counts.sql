, used AS (SELECT lower(regexp_replace(email_domain, '^\s+|\s+$', '', 'g')) AS domain FROM customers_summary WHERE email_domain IS NOT NULL AND email_domain <> '')
SELECT domain, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share FROM used GROUP BY domain
