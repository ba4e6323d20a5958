-- The usable keywords of the draft rules.
SELECT DISTINCT *
FROM (SELECT rule_no, counts_as_known, unnest(keywords) AS keyword FROM name_rules)
WHERE keyword <> ''
