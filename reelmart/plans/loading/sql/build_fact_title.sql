WITH members AS (${list_members})
SELECT * FROM (${entry_combinations})
