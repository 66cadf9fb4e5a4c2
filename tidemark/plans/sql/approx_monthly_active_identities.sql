-- Per month 2015-01..2026-12, distinct network identities in force (inclusive rule).
WITH m AS (SELECT CAST(d AS DATE) AS month, d AS m_from, d + INTERVAL 1 MONTH AS m_to
           FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS g(d)),
a AS (SELECT m.month, x.network_identity
      FROM m JOIN identity_version AS x
        ON (m.m_to >= x.related_from_dttm OR m.m_to >= x.related_to_dttm)
       AND (m.m_from <= x.related_to_dttm OR m.m_from <= x.related_from_dttm))
SELECT m.month, CAST(count(DISTINCT a.network_identity) AS DOUBLE) AS est_identities
FROM m LEFT JOIN a ON m.month = a.month GROUP BY m.month
