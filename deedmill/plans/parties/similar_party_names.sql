WITH folded AS (
    SELECT DISTINCT name,
           translate(name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals
    FROM latest_real_parties WHERE length(name) >= 3
), runs AS (
    SELECT name, len(trigrams) AS size, unnest(trigrams) AS trigram
    FROM (SELECT name, list_distinct([substring(capitals, n, 3) FOR n IN range(1, length(name) - 1)])
                       AS trigrams FROM folded)
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM runs a JOIN runs b USING (trigram)
WHERE a.name < b.name AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
GROUP BY a.name, b.name, a.size, b.size
HAVING similarity >= 0.8
