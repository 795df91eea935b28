"""Shared SQL fragments for the ``sql`` modules, which hold the DuckDB reference queries for the jobs.

The reference queries are deliberately naive, using windows over entire keys and pairwise joins, and
share no code with the jobs. The tests compare their results with the job output.
"""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

POST_COLUMNS = (
    "post_id, source, author, author_username, created_at, collected_at, text, title, url, score, "
    "num_comments, num_likes, num_reposts, num_replies, subreddit, content_id, nsfw, raw_uri"
)

SOURCE_NAMES = "(VALUES ('reddit'), ('bluesky'), ('x')) AS sources(source)"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace(text: str) -> str:
    return f"regexp_replace({strip(text)}, '{WHITESPACE_PATTERN}+', ' ', 'g')"


def to_utc(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))"


def utc_day(instant: str) -> str:
    return f"{to_utc(instant)}::DATE"


def utc_week(instant: str) -> str:
    return f"date_trunc('week', {to_utc(instant)})::DATE"


def parse_iso_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?"
    with_time = f"if(length({text}) = 10, ({text}) || 'T00:00', {text})"
    with_seconds = rf"regexp_replace({with_time}, '^(.{{16}})([Z+-].*)?$', '\1:00\2')"
    with_zone = rf"regexp_replace({with_seconds}, '^(.{{19}}[.0-9]*)$', '\1Z')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({with_zone} AS TIMESTAMPTZ) END"


def format_iso_timestamp(instant: str) -> str:
    return f"replace(strftime({to_utc(instant)}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00'"


def latest(relation: str) -> str:
    return f"""(
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (
            PARTITION BY source, post_id ORDER BY collected_at DESC, extraction_name DESC, pos DESC) = 1)"""


LATEST_POSTS = latest("lake_posts")

TEXT_BLOCK = f"""concat_ws(chr(10),
    'fonte=' || source, 'post_id=' || post_id, 'autor=' || author,
    'usuario=' || coalesce(nullif(author_username, ''), 'desconhecido'),
    'data=' || coalesce({format_iso_timestamp("created_at")}, 'desconhecida'),
    'texto=' || text, 'url=' || url, 'titulo=' || title, 'subreddit=' || subreddit, 'score=' || score,
    'comentarios=' || num_comments, 'respostas=' || num_replies, 'retweets=' || num_reposts,
    'curtidas=' || num_likes, 'cid=' || content_id, 'uri=' || raw_uri,
    'nsfw=' || CASE WHEN nsfw THEN 'True' WHEN NOT nsfw THEN 'False' END,
    'coletado_em=' || {format_iso_timestamp("collected_at")})"""
