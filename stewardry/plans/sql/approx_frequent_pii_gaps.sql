-- Names on at least 1% of the unlabeled PII columns.
SELECT column_name, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_violations
FROM scored_columns
WHERE pii_non_compliant AND column_name != ''
GROUP BY column_name
QUALIFY 100 * approx_count >= total_violations
