-- Near words are those that become equal when one place, or one gap, is masked in each.
WITH RECURSIVE words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
           count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
    WHERE length(run) >= 6 GROUP BY 1 HAVING count(*) >= 5
), masks AS (
    SELECT word, n, unnest([
               CASE WHEN place < length(word) THEN word[:place] || '*' || word[place + 2:] END,
               word[:place] || '*' || word[place + 1:]]) AS mask
    FROM (SELECT *, unnest(range(length(word) + 1)) AS place FROM words)
), near AS (
    SELECT DISTINCT a.word, b.word AS other, b.n AS other_n
    FROM masks a JOIN masks b USING (mask) WHERE a.word <> b.word
), formed AS (
    SELECT word, n, count(other) AS n_near,
           CASE WHEN max(other_n) >= 5 * n THEN first(other ORDER BY other_n DESC, other) END AS form,
           CASE WHEN max(other_n) >= 5 * n THEN max(other_n) END AS form_n
    FROM words LEFT JOIN near USING (word) GROUP BY word, n
), rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL
    SELECT formed.word, root FROM formed JOIN rooted ON formed.form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
