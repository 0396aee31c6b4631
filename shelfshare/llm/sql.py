"""DuckDB SQL reference implementations of the exact audits, written from their definitions and not optimized."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TEXTS_WITHOUT_REPEATS = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (SELECT doc_id, place, word, whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS shingle, count(*) OVER ahead AS length
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
shingles AS (SELECT DISTINCT doc_id, shingle FROM windows WHERE length = 5 OR place = 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY x.doc_id, y.doc_id
),
links AS MATERIALIZED (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

TEXTS_WITHOUT_COMMON_LINES = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split),
keyed AS (SELECT *, trim({_LOWER_SQL.format("line")}, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS key FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

# Bitwise CRC-32 of the decimal ``doc_id``. The constants are 0xFFFFFFFF and the reversed polynomial.
_ID_CHECKSUM_SQL = """xor(4294967295, list_reduce(
    flatten(list_transform(string_split(doc_id::VARCHAR, ''),
        lambda digit: list_transform(range(8), lambda place: (ascii(digit) >> place) & 1))),
    lambda crc, low: xor(crc >> 1, 3988292384 * (xor(crc, low) & 1)), 4294967295))"""
_LENGTH_PREFIXED_FIELDS_SQL = " || ".join(
    f"coalesce(strlen({field}::VARCHAR) || ':' || {field}, '-')"
    for field in ("doc_id", "source", "lang", "n_chars", "{text}")
)
# Traverse each row's {tree} upwards from {start}, collecting sibling hashes. ``width`` is 1 at the root.
_MERKLE_LEVELS_SQL = """
    SELECT {tree} AS tree, id, digest, digest AS node, offered AS folded, '' AS siblings,
        row_number() OVER (PARTITION BY {tree} ORDER BY id NULLS FIRST) - 1 AS place,
        count(*) OVER (PARTITION BY {tree}) AS width, []::STRUCT(l VARCHAR, r VARCHAR)[] AS steps
    FROM {start}
    UNION ALL
    SELECT tree, id, digest, sha256(run), sha256(l || folded || r), siblings || l || r, place // 16,
        (width + 15) // 16, list_append(steps, struct_pack(l, r))
    FROM (
        SELECT climber.*, run, left(run, 64 * (place % 16)) AS l, substr(run, 64 * (place % 16) + 65) AS r
        FROM {name} climber JOIN (
            SELECT tree, place // 16 AS parent, string_agg(node, '' ORDER BY place) AS run
            FROM (SELECT DISTINCT tree, place, node FROM {name}) GROUP BY ALL
        ) runs ON runs.tree IS NOT DISTINCT FROM climber.tree AND parent = place // 16
        WHERE width > 1
    )"""

MANIFEST_WITH_TAMPERING_DRILL = f"""
WITH RECURSIVE leaves AS (
    SELECT doc_id AS id, source, sha256({_LENGTH_PREFIXED_FIELDS_SQL.format(text="text")}) AS digest,
        if({_ID_CHECKSUM_SQL} % 5 = 0, sha256({_LENGTH_PREFIXED_FIELDS_SQL.format(text=_LOWER_SQL.format("text"))}), digest) AS offered
    FROM documents
),
below AS ({_MERKLE_LEVELS_SQL.format(name="below", start="leaves", tree="source")}),
subroots AS (SELECT DISTINCT tree AS id, node AS digest, node AS offered FROM below WHERE width = 1),
crown AS ({_MERKLE_LEVELS_SQL.format(name="crown", start="subroots", tree="''::VARCHAR")})
SELECT below.id AS doc_id, below.digest AS leaf, below.node AS subroot, crown.node AS root,
    sha256(below.siblings || crown.siblings) AS proof_sha256,
    list_reduce(list_transform(crown.steps, lambda step: step.l || '*' || step.r),
        lambda so_far, step: sha256(replace(step, '*', so_far)), below.folded) AS folded_root,
    folded_root = root AS verified
FROM below JOIN crown ON crown.id IS NOT DISTINCT FROM below.tree WHERE below.width = 1 AND crown.width = 1
"""

ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digits,
        nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda n: substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + ((('0x' || substr(digits, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5)) & 31), 1)), ''
    ) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM hashed
"""

INFILLING_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n,
        list_transform(range(4), lambda i: ('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT) AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        coalesce(array_to_string(units[1:low], ''), '') AS head,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:n], ''), '') AS tail
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
"""
