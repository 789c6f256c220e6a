"""DuckDB SQL reference implementations of the corpus queries, over views of the warehouse tables.

They share no code with the Spark implementations, so comparing the results validates both.
"""

# Water-filling: sources reach their cap in order of size / weight. Assuming that all preceding
# sources are capped gives each source a candidate level, in words per unit of weight. Every
# candidate is a lower bound on the true level, and the maximum is exact.
SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filled - source_size))
        / (sum(weight) OVER () - sum(weight) OVER filled + weight) AS level
    FROM sources
    WINDOW filled AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

EXACT_NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS point FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
measured AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_distance(query.point, other.point) AS score
    FROM usable query JOIN usable other
        ON query.vec_id <> other.vec_id AND len(query.point) = len(other.point)
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INTEGER AS rank,
    vec_id, score
FROM measured QUALIFY rank <= 10
"""

CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, ifnull(turn, 0) AS turn, ifnull(role, '') AS role, ifnull(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars,
    sha256(trained) AS loss_sha256
FROM joined
"""

REPEATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(ifnull(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (
    SELECT *, ifnull(doc_id <> keeper, false) AS goes FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(ifnull(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

DOCUMENT_WORDS = r"""
SELECT doc_id, regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
"""

# Requires worded(doc_id, words). In every qualifying run, at least five consecutive words repeat
# one period later, so a run is a contiguous range of positions whose 5-grams recur at the same lag.
RUNS_OF_WORDS = """
WITH placed AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM worded
),
grams AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS gram FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
recurring AS (
    SELECT doc_id, early.place, late.place - early.place AS period
    FROM grams early JOIN grams late USING (doc_id, gram) WHERE early.place < late.place
),
series AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id, period ORDER BY place) AS number
    FROM recurring
),
stretches AS (
    SELECT doc_id, min(place) AS start, count(*) + 4 + period AS length, period
    FROM series GROUP BY doc_id, period, number
),
runs AS (
    SELECT doc_id, start, length, min(period) AS period
    FROM stretches WHERE length >= greatest(6, 4 * period) GROUP BY ALL
),
summaries AS (
    SELECT doc_id, count(*) AS n_runs, first(runs ORDER BY length DESC, start, period) AS longest,
        string_agg(concat_ws(',', start, length, period) || chr(10), '' ORDER BY start, period)
            AS listing
    FROM runs GROUP BY doc_id
),
dropped AS (SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs),
collapsed AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS kept
    FROM placed ANTI JOIN dropped USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, ifnull(n_runs, 0) AS n_runs, longest.start, longest.length, longest.period,
    1000 * longest.length // longest.period AS exponent_milli,
    sha256(ifnull(listing, '')) AS runs_sha256, sha256(ifnull(kept, '')) AS collapsed_sha256
FROM worded LEFT JOIN summaries USING (doc_id) LEFT JOIN collapsed USING (doc_id)
"""

PERIODIC_RUNS = f"WITH worded AS ({DOCUMENT_WORDS}) FROM ({RUNS_OF_WORDS})"
