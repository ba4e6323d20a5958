-- Every row of the client list, run through the draft rules one by one.
-- uses: rule_keywords
WITH RECURSIVE steps AS (
    SELECT row_number() OVER (ORDER BY rule_no) AS step, type_label, keywords FROM name_rules
),
chain AS (
    SELECT row_id, 0::BIGINT AS step, client_name AS label FROM client_list
    UNION ALL
    SELECT row_id, steps.step,
           if(len(list_filter(keywords, lambda word: word <> '' AND contains(label, word))) > 0,
              type_label, label)
    FROM chain JOIN steps ON steps.step = chain.step + 1
)
SELECT row_id, client_id, client_name,
       CASE WHEN client_name IS NULL THEN NULL
            WHEN EXISTS (FROM rule_keywords WHERE counts_as_known AND contains(client_name, keyword))
            THEN label
            ELSE 'SEM IDENTIFICACAO' END AS type_label
FROM client_list JOIN chain USING (row_id)
WHERE step = (SELECT count(*) FROM name_rules)
