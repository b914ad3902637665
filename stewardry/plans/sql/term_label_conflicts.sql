-- Terms whose columns are labelled inconsistently.
WITH voted AS (
    SELECT *, count(security_classification)
        OVER (PARTITION BY term_name, security_classification) AS votes
    FROM silver_columns
    WHERE term_name IS NOT NULL
)
SELECT term_name, count(*) AS column_count,
    count(DISTINCT security_classification) AS classification_count,
    first(security_classification ORDER BY votes DESC, security_classification)
        AS top_classification,
    count(*) FILTER (pii_flag) AS pii_true_count,
    count(*) FILTER (NOT pii_flag) AS pii_false_count
FROM voted
GROUP BY term_name
HAVING classification_count > 1 OR count(DISTINCT pii_flag) = 2
