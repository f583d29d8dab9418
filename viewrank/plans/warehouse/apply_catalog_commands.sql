SELECT *, count(*) AS copies FROM edited_catalog GROUP BY ALL
