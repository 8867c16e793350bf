WITH RECURSIVE links AS (
    SELECT a.entry_id, b.entry_id AS other FROM roster a JOIN roster b USING (cik)
    UNION
    SELECT a.entry_id, b.entry_id FROM roster a JOIN roster b USING (ticker) WHERE ticker <> ''
), reach AS (
    SELECT entry_id, entry_id AS reached FROM roster
    UNION
    SELECT reach.entry_id, other FROM reach JOIN links ON links.entry_id = reached
)
SELECT entry_id, min(reached) AS family_id, count(*) AS family_size FROM reach GROUP BY entry_id
