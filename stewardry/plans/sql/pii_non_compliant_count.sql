-- How many columns hold unclassified personal data.
SELECT count(*) AS pii_non_compliant_columns FROM scored_columns WHERE pii_non_compliant
