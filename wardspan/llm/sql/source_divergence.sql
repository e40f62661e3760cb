-- Each source's distance from the others of its language, and the ten terms that mark it out.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
), occurrences AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), vocabulary AS (
    SELECT lang, term, count(*) AS lang_count
    FROM occurrences GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, lang_count, count(doc) AS n
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY lang, source, term, lang_count
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_count + 2) // sum(lang_count + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS total
    FROM shares a JOIN shares b USING (lang, term) GROUP BY lang, a.source, b.source
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(total, 0) AS value
    FROM sources a
    JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
