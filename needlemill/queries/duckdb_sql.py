"""DuckDB SQL reference implementations of the simpler queries, over views of the warehouse tables.

They share no code with the Spark versions, so comparing the results validates both.
"""

_STANDING = "standing AS (SELECT DISTINCT pattern FROM motifs WHERE pattern <> '')"
_LISTED = (
    "listed AS (SELECT DISTINCT set_id, pattern FROM patterns WHERE pattern <> '')"
)

# Recursive CTE that finds successive occurrences. Requires a searched(id, text, pattern) CTE.
_HITS = """
steps AS (
    SELECT id, pattern, -1::BIGINT AS position, text AS rest
    FROM searched WHERE contains(text, pattern)
    UNION ALL
    SELECT id, pattern, position + strpos(rest, pattern), substr(rest, strpos(rest, pattern) + 1)
    FROM steps WHERE contains(rest, pattern)
),
hits AS (SELECT id, position::INTEGER AS position, pattern FROM steps WHERE position >= 0)
"""

_STANDING_HITS = f"""
WITH RECURSIVE {_STANDING},
searched AS (
    SELECT doc_id AS id, text, pattern FROM texts JOIN standing ON contains(text, pattern)
),
{_HITS}
"""

_OWN_LIST_HITS = f"""
WITH RECURSIVE {_LISTED},
searched AS (SELECT doc_id AS id, text, pattern FROM texts JOIN listed USING (set_id)),
{_HITS}
"""

_LATER_LISTS = """
later AS (
    SELECT list_name, unnest(entries) AS pattern FROM (VALUES
        ('repeats', [repeat('CCTG', 4), repeat('GGCAT', 3)]),
        ('faults', ['lease lost', 'queue full', 'retry, retry']),
        ('strays', [repeat('N', 12), 'X*', '\N{COMPASS}'])
    ) AS lists(list_name, entries)
)
"""

_STATES = f"""
WITH {_LISTED},
prefixes AS (SELECT *, left(pattern, unnest(range(length(pattern) + 1))) AS state FROM listed),
states AS (SELECT DISTINCT set_id, state FROM prefixes),
suffixes AS (SELECT *, right(state, unnest(range(length(state) + 1))) AS suffix FROM states)
"""

FIND_ONE_OVERLAPPING = f"""
WITH RECURSIVE searched AS (SELECT doc_id AS id, text, 'TATATA' AS pattern FROM texts), {_HITS}
SELECT id AS doc_id, position FROM hits
"""

FIND_ALL_MOTIFS = f"""{_STANDING_HITS}
SELECT id AS doc_id, position, pattern,
    row_number() OVER (PARTITION BY id ORDER BY position + length(pattern), position) AS match_no
FROM hits
"""

FIND_FRAGMENTS_IN_DOCUMENTS = f"""
WITH RECURSIVE searched AS (
    SELECT doc_id AS id, text, unnest(['the', 'tion', 'ing', 'an']) AS pattern FROM documents
), {_HITS}
SELECT id AS doc_id, position, pattern FROM hits
"""

PASSAGES_IN_DOCUMENTS = f"""
WITH RECURSIVE passages AS (SELECT DISTINCT text AS pattern FROM benchmark WHERE text <> ''),
searched AS (
    SELECT doc_id AS id, text, pattern FROM documents JOIN passages ON contains(text, pattern)
), {_HITS}
SELECT id AS doc_id, item_id, position FROM hits JOIN benchmark ON text = pattern
"""

LONGEST_MATCH_PER_END = f"""{_STANDING_HITS}
SELECT id AS doc_id, (position + length(pattern))::INTEGER AS end_position, position, pattern
FROM hits
QUALIFY position = min(position) OVER (PARTITION BY id, position + length(pattern))
"""

MATCH_SNIPPETS = f"""{_OWN_LIST_HITS}
SELECT doc_id, position, pattern,
    text[greatest(position - 19, 1) : position + length(pattern) + 20] AS snippet
FROM hits JOIN texts ON doc_id = id
"""

SEARCH_AND_SAVE_DICTIONARIES = f"""{_OWN_LIST_HITS}
SELECT doc_id, set_id, position, pattern FROM hits JOIN texts ON doc_id = id
"""

MATCHES_PER_PATTERN = f"""{_STANDING_HITS}
SELECT pattern, count(id) AS n_matches, count(DISTINCT id) AS n_texts
FROM standing LEFT JOIN hits USING (pattern) GROUP BY pattern
"""

FIRST_LAST_OCCURRENCE = f"""{_STANDING_HITS}
SELECT id AS doc_id, pattern, min(position) AS first_position, max(position) AS last_position,
    count(*) AS n_matches
FROM hits GROUP BY id, pattern
"""

TOP_TEXTS_PER_PATTERN = f"""{_STANDING_HITS}
SELECT pattern,
    (row_number() OVER (PARTITION BY pattern ORDER BY count(*) DESC, id))::INTEGER AS rank,
    id AS doc_id, count(*) AS n_matches
FROM hits GROUP BY id, pattern QUALIFY rank <= 5
"""

TEXTS_WITH_MATCH = f"""
WITH {_LISTED}
SELECT DISTINCT doc_id, set_id FROM texts JOIN listed USING (set_id) WHERE contains(text, pattern)
"""

TEXTS_WITHOUT_MATCH = f"""
WITH {_STANDING}
SELECT doc_id, length(text)::INTEGER AS n_chars
FROM texts ANTI JOIN standing ON contains(text, pattern)
"""

VALIDATE_PATTERNS = """
SELECT pattern_id, set_id,
    CASE WHEN pattern IS NULL THEN 'null' WHEN pattern = '' THEN 'empty'
        WHEN pattern_id > min(pattern_id) OVER copies THEN 'repeat' ELSE 'ok' END AS status,
    CASE WHEN pattern <> '' THEN min(pattern_id) OVER copies END AS kept_id,
    length(pattern)::INTEGER AS n_chars
FROM patterns WINDOW copies AS (PARTITION BY set_id, pattern)
"""

PATTERN_ALPHABET_VIOLATIONS = """
SELECT pattern_id, set_id, place::INTEGER AS position, pattern[place + 1] AS symbol
FROM (SELECT *, unnest(range(length(pattern))) AS place FROM patterns)
JOIN pattern_sets USING (set_id)
WHERE alphabet <> '' AND NOT contains(alphabet, pattern[place + 1])
"""

DICTIONARY_STATES = f"""{_STATES}
SELECT set_id, state, length(state)::INTEGER AS depth, bool_or(state = pattern) AS accepting,
    count(*) AS n_patterns, count(DISTINCT nullif(pattern[length(state) + 1], '')) AS n_children
FROM prefixes GROUP BY set_id, state
"""

DICTIONARY_EDGES_BY_DEPTH = f"""{_STATES}
SELECT set_id, row_number() OVER (PARTITION BY set_id ORDER BY length(state), state) AS edge_no,
    length(state)::INTEGER AS depth, left(state, length(state) - 1) AS from_state,
    right(state, 1) AS symbol, state AS to_state
FROM states WHERE state <> ''
"""

DICTIONARY_FAIL_LINKS = f"""{_STATES}
SELECT suffixes.set_id, suffixes.state, arg_max(suffix, length(suffix)) AS fail_state
FROM suffixes JOIN states ON states.set_id = suffixes.set_id AND states.state = suffix
WHERE suffix <> suffixes.state GROUP BY suffixes.set_id, suffixes.state
"""

DICTIONARY_OUTPUTS = f"""{_STATES}
SELECT listed.set_id, state, pattern, length(pattern)::INTEGER AS n_chars,
    pattern <> state AS inherited
FROM suffixes JOIN listed ON listed.set_id = suffixes.set_id AND pattern = suffix
"""

FIND_MATCHES_IN_SQL = f"""{_STANDING_HITS}
SELECT doc_id, origin, position, pattern, motif_id
FROM hits JOIN texts ON doc_id = id
JOIN (SELECT pattern, min(motif_id) AS motif_id FROM motifs GROUP BY pattern) USING (pattern)
"""

OWN_LIST_TOTALS_IN_SQL = f"""{_OWN_LIST_HITS}
SELECT set_id, origin, pattern, count(*) AS n_matches, count(DISTINCT id) AS n_texts
FROM hits JOIN texts ON doc_id = id GROUP BY ALL
"""

_PROBE_MATCHES = f"""
WITH RECURSIVE probes AS (
    SELECT DISTINCT pattern FROM patterns JOIN pattern_sets USING (set_id)
    WHERE set_name = 'panel' AND pattern <> ''
),
searched AS (SELECT doc_id AS id, text, pattern FROM texts JOIN probes ON contains(text, pattern)),
{_HITS}
SELECT id AS doc_id, position, pattern FROM hits
"""

FIND_MATCHES_BY_TABLE_FUNCTION = _PROBE_MATCHES
FIND_PROBES_BY_RAREST_ANCHORS = _PROBE_MATCHES

SEARCH_INDEXED_TEXTS = f"""
WITH RECURSIVE {_LATER_LISTS},
searched AS (SELECT doc_id AS id, text, pattern FROM texts JOIN later ON contains(text, pattern)),
{_HITS}
SELECT list_name, id AS doc_id, position, pattern FROM hits JOIN later USING (pattern)
"""

SEARCH_INDEX_OF_CURRENT_FILES = rf"""
WITH RECURSIVE {_LATER_LISTS},
wanted AS (SELECT pattern FROM later UNION SELECT unnest(['CAGCAG', 'TATATA'])),
newest AS (
    SELECT file_id, file_path, regexp_replace(try(decode(content)), '\r\n?', chr(10), 'g') AS text
    FROM text_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) = 1
),
searched AS (
    SELECT file_id AS id, text, pattern FROM newest JOIN wanted ON contains(text, pattern)
), {_HITS}
SELECT file_path, file_id, position, pattern FROM hits JOIN newest ON file_id = id
"""
