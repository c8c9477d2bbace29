"""DuckDB SQL fragments shared across queries."""

USABLE_PREDICATE = "score > 0 AND author IS NOT NULL AND body <> '[removed]'"
STAR_LABEL_EXPR = "CASE WHEN isnan(overall) THEN NULL WHEN overall >= 4 THEN 1 WHEN overall <= 2 THEN 0 END"
CREATED = """CASE WHEN created_utc >= -62135596800 AND created_utc < 253402300800
    THEN epoch_ms(trunc(created_utc * 1000)::BIGINT) END"""


def words(text_col: str) -> str:
    """Build an expression that tokenizes ``text_col`` into a list of words, excluding stop words."""
    normalized_expr = (
        rf"lower(regexp_replace({text_col}, '[!-\-/:-@\[-`{{-~]', '', 'g'))"
    )
    return f"""list_filter(
        CASE WHEN regexp_full_match({normalized_expr}, ' +') THEN [] ELSE string_split(rtrim({normalized_expr}, ' '), ' ') END,
        lambda w: w NOT IN ('the', 'was', 'i', 'a', 'is'))"""


def terms_expr(text_col: str) -> str:
    """Build an expression that extracts a list of search terms from ``text_col``."""
    return rf"regexp_extract_all(lower({text_col}), '[\p{{L}}\p{{N}}]+')"


def to_utc(timestamp_col: str) -> str:
    """Build an expression that converts ``timestamp_col`` to a UTC timestamp without time zone."""
    return f"make_timestamp(epoch_us({timestamp_col}))"


def lexicon_query(relation: str, group_cols: str = "") -> str:
    """Build a query for positive and negative word counts over a relation with ``text`` and ``label`` columns.

    If given, ``group_cols`` lists additional grouping columns and must end with a comma.
    """
    return f"""SELECT {group_cols} word, count(*) FILTER (label = 1) AS pos_count, count(*) FILTER (label = 0) AS neg_count
        FROM (SELECT {group_cols} label, unnest({words("text")}) AS word FROM {relation} WHERE label IN (0, 1)) GROUP BY ALL"""


def scored_cte(relation: str, text_col: str = "body") -> str:
    """Build the ``scored`` CTE: ``relation`` plus ``sentiment`` and ``known`` (count of tokens in ``weights``)."""
    return f"""numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {relation}),
    hits AS (
        SELECT row_id, sum(weight)::BIGINT AS total, count(*) AS uses
        FROM (SELECT row_id, unnest({words(text_col)}) AS word FROM numbered) JOIN weights USING (word) GROUP BY row_id),
    scored AS (
        SELECT numbered.*, coalesce(total, 0) AS sentiment, coalesce(uses, 0) AS known
        FROM numbered LEFT JOIN hits USING (row_id))"""


def matches_ctes(jobs: str) -> str:
    """Build the CTEs ``asked`` (the input jobs) and ``matches`` (matching threads, ranked per job ``id``)."""
    return f"""asked AS (SELECT *, coalesce(min_messages, 5000) AS quota, {terms_expr("topic")} AS wanted FROM {jobs}),
    titles AS (
        SELECT DISTINCT thread_id, lower(subreddit) AS community, {terms_expr("title")} AS held
        FROM threads WHERE created_utc BETWEEN 1672531200 AND 1704067200),
    found AS (
        SELECT id, thread_id, len(list_filter(held, lambda t: list_contains(wanted, t)))::INT AS relevance
        FROM asked JOIN titles ON lower(subreddit) = community WHERE len(wanted) > 0 AND list_has_all(held, wanted)),
    matches AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY relevance DESC, thread_id) AS rank,
               (rank - 1) // 100 AS page
        FROM found)"""


def collection_ctes(jobs: str) -> str:
    """Extend :func:`matches_ctes` with ``taken`` (selected threads) and ``collected`` (comments) per job ``id``."""
    return f"""{matches_ctes(jobs)}, {LATEST_COMMENTS_CTE},
    kept AS (SELECT * FROM latest WHERE depth < 4 AND {USABLE_PREDICATE}),
    pages AS (SELECT id, page, count(comment_id) AS size FROM matches LEFT JOIN kept USING (thread_id) GROUP BY ALL),
    taken_pages AS (
        SELECT id, page FROM pages JOIN asked USING (id)
        QUALIFY sum(size) OVER (PARTITION BY id ORDER BY page) - size < quota),
    taken AS (SELECT id, thread_id FROM matches JOIN taken_pages USING (id, page)),
    collected AS (SELECT id, kept.* FROM taken JOIN kept USING (thread_id))"""


LABELLED_REVIEWS = f"(SELECT review_source, review_text AS text, {STAR_LABEL_EXPR} AS label FROM reviews)"
WEIGHTS_CTE = f"weights AS (SELECT word, pos_count - neg_count AS weight FROM ({lexicon_query('training_texts')}))"
SCORED_MESSAGES_CTES = f"{WEIGHTS_CTE}, {scored_cte('messages')}"
MESSAGE_WORDS = f"(SELECT *, unnest({words('body')}) AS word FROM messages)"

LATEST_COMMENTS_CTE = """latest AS (
        SELECT * FROM raw_comments
        QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_utc DESC) = 1)"""
SCORED_COMMENTS_CTES = f"{WEIGHTS_CTE}, {LATEST_COMMENTS_CTE}, {scored_cte(f'latest WHERE {USABLE_PREDICATE}')}"

JOB_COLUMNS = f"""id, guid, {to_utc("created_datetime")} AS created_datetime, {to_utc("ended_datetime")} AS ended_datetime,
    job_status, subreddit, topic"""
MESSAGE_COLUMNS = f"""total_awards_received, ups, downs, score, gilded, {CREATED} AS created, body, permalink,
    subreddit_name_prefixed"""

PARSED_LINES_CTES = """documents AS (
        SELECT *, CASE WHEN json_valid(line) THEN line ELSE 'null' END AS json FROM review_lines),
    checked AS (
        SELECT *, json_type(json) = 'OBJECT'
            AND coalesce(json_type(json, '$.overall'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
            AND coalesce(json_type(json, '$.reviewText'), 'NULL') IN ('NULL', 'VARCHAR') AS sound
        FROM documents),
    parsed AS (
        SELECT line_id, file_name, line, sound, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
               CASE WHEN sound THEN (json ->> '$.overall')::DOUBLE END AS overall,
               CASE WHEN sound THEN json ->> '$.reviewText' END AS review_text
        FROM checked)"""
