WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct([pair[1] || ' ' || pair[2]
                                    FOR pair IN list_zip(words[:-2], words[2:])])
           END AS shingles
    FROM (SELECT doc_id, regexp_extract_all(
              translate(coalesce(text, ''),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x20\x09-\x0D]+') AS words FROM documents)
), held AS (
    SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM docs
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.row_no, a.doc_id, a.size, b.row_no, b.doc_id, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs
LEFT JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
