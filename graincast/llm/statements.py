"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

URL_VERDICTS_SQL = """
WITH rules (action, host, path) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
), urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(action, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

EXACT_COPY_GROUPS_SQL = """
WITH contents AS (
    SELECT
        doc_id,
        translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS content
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept,
    sha256(content) AS text_sha256
FROM contents
WINDOW copies AS (PARTITION BY content)
"""

CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), placed AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        role IS DISTINCT FROM lag(role) OVER in_order AS opens_block,
        len(regexp_extract_all(
            text, '[<\[]\\*(/?s>|/?(SYS|INST|ROLE)\]|(ASST|NEXT|TEXT)\])'
        )) AS escapes
    FROM turns
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
), joined AS (
    SELECT
        conv_id,
        count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS transcript,
        string_agg(IF(role = 'assistant', text, ''), '' ORDER BY place) AS loss,
        length('<s>') + sum(length(text) + escapes + length(
            CASE
                WHEN NOT opens_block THEN '[NEXT]'
                WHEN role = 'system' THEN '[SYS][/SYS]'
                WHEN role = 'user' THEN '[INST][/INST]'
                WHEN role = 'assistant' THEN '[ASST]</s>'
                ELSE '[ROLE]' || role || '[TEXT][/ROLE]'
            END
        )) AS formatted_chars
    FROM placed
    GROUP BY conv_id
)
SELECT
    conv_id, n_turns, sha256(transcript) AS turns_sha256, length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256, formatted_chars::BIGINT AS formatted_chars
FROM joined
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT
        doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT
        doc_id, place, word,
        place + 50 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

TRAINING_TRIPLETS_SQL = """
WITH points AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT
        a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
        list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM points a JOIN points b ON a.vec_id % 100 = 0 AND a.vec_id != b.vec_id
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score
    FROM scores
    WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT
    anchor_id,
    positive_id,
    row_number() OVER hardest_first::INT AS rank,
    vec_id AS negative_id,
    positive_score,
    score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT is_alike AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score
WINDOW hardest_first AS (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""
