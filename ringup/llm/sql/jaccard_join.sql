WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM worded),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reachable.doc_id, links.partner FROM reachable JOIN links ON links.doc_id = reachable.other)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
