WITH words AS (
    SELECT doc_id, unnest(all_words) AS word, generate_subscripts(all_words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS all_words FROM documents)
), ngrams AS (
    SELECT *, lag(word) OVER in_text || ' ' || word AS bigram,
              lag(word, 2) OVER in_text || ' ' || lag(word) OVER in_text || ' ' || word AS trigram
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS n1,
           count(bigram) OVER (PARTITION BY bigram) - count(bigram) OVER (PARTITION BY bigram, doc_id) AS n2,
           count(trigram) OVER (PARTITION BY trigram) - count(trigram) OVER (PARTITION BY trigram, doc_id) AS n3
    FROM ngrams
), scored AS (
    SELECT doc_id, least(place, 3) - CASE WHEN n3 > 0 THEN 3 WHEN n2 > 0 THEN 2 ELSE 1 END AS backoffs,
           CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER in_text
                WHEN n2 > 0 THEN n2 / lag(n1) OVER in_text
                ELSE (n1 + 1) / (n0 + 1) END AS score
    FROM elsewhere WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       coalesce(sum(log10(score) + backoffs * log10(0.4)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
