"""Table schemas, keys and payload schemas of the warehouse."""

from __future__ import annotations

# Raw movie log: one row per movie listing per pull, append-only.
MOVIE_RAW_COLUMNS = ["id", "tmdb_id", "source_endpoint", "page_number", "raw_payload", "pulled_at"]
MOVIE_RAW_DDL = (
    "id bigint, tmdb_id bigint, source_endpoint string, page_number int, "
    "raw_payload string, pulled_at timestamp_ntz"
)

# Raw genre log: one genre-list document per pull.
GENRE_RAW_COLUMNS = ["id", "raw_payload", "pulled_at"]
GENRE_RAW_DDL = "id bigint, raw_payload string, pulled_at timestamp_ntz"

# Landed API responses that have not been loaded yet.
PAGE_RESPONSE_DDL = (
    "response_id bigint, endpoint string, page int, fetched_at timestamp_ntz, "
    "landed_at timestamp_ntz, status int, body string"
)

POPULAR_ENDPOINT = "movie/popular"
GENRE_ENDPOINT = "genre/movie/list"

# Fields of a movie payload that normalization reads. Metrics are captured as variants so
# that a JSON number can be told apart from a quoted string.
MOVIE_ATTRIBUTE_FIELDS = [
    "title",
    "original_title",
    "original_language",
    "release_date",
    "overview",
    "poster_path",
]
MOVIE_ATTRIBUTE_SCHEMA = ", ".join(f"{name} string" for name in MOVIE_ATTRIBUTE_FIELDS)
MOVIE_GENRE_SCHEMA = "genre_ids array<int>"
MOVIE_METRIC_SCHEMA = "popularity variant, vote_average variant, vote_count variant"

GENRE_DOCUMENT_SCHEMA = "genres array<struct<id:int,name:string>>"

# Silver tables: name -> (columns, key columns, required non-null columns).
SILVER_GENRE = ("genre_id int, genre_name string", ["genre_id"], ["genre_name"])
SILVER_MOVIE = (
    "movie_id bigint, title string, original_title string, original_language string, "
    "release_date date, overview string, poster_path string",
    ["movie_id"],
    ["title"],
)
SILVER_MOVIE_GENRE = ("movie_id bigint, genre_id int", ["movie_id", "genre_id"], [])
SILVER_DAILY_STAT = (
    "movie_id bigint, snapshot_date date, popularity decimal(18,6), "
    "vote_average decimal(18,6), vote_count int",
    ["movie_id", "snapshot_date"],
    [],
)

MOVIE_COLUMNS = [
    "movie_id",
    "title",
    "original_title",
    "original_language",
    "release_date",
    "overview",
    "poster_path",
]
DAILY_STAT_COLUMNS = ["movie_id", "snapshot_date", "popularity", "vote_average", "vote_count"]

# Lineage columns kept beside the silver rows so later merges can tell which payload is newer.
SOURCE_ORDER = ["src_pulled_at", "src_id"]
