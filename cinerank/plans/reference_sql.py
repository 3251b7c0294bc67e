"""Reference SQL (DuckDB dialect) for results that plain SQL can state exactly.

Each statement reads the raw tables as views of the same names (``films``, ``film_ratings``, ...) and
returns what the job of the same key in :data:`STATEMENTS` returns. The tests run both and compare.
Shared pieces are common table expressions, composed below into one top-level constant per result.
"""

# -- shared common table expressions ---------------------------------------------------------

_STATS = """stats AS (
  SELECT film_id, avg(rating) AS avg_rating, count(rating) AS num_ratings
  FROM film_ratings GROUP BY film_id)"""

_MOVIES = _STATS + """,
movies AS (
  SELECT f.film_id, f.title, f.genres,
         TRY_CAST(NULLIF(regexp_extract(f.title, '\\(([0-9]{4})\\)', 1), '') AS INTEGER) AS year,
         coalesce(round(s.avg_rating, 3), 0.0) AS avg_rating,
         coalesce(s.num_ratings, 0)::BIGINT AS num_ratings
  FROM films f LEFT JOIN stats s USING (film_id))"""


def _popular(m: int) -> str:
    return _MOVIES + f""",
prior AS (SELECT avg(avg_rating) AS c FROM stats WHERE num_ratings > 0),
weighted AS (
  SELECT film_id, title, avg_rating, num_ratings,
         num_ratings::DOUBLE / (num_ratings + {m}) * avg_rating
         + {m}::DOUBLE / (num_ratings + {m}) * (SELECT c FROM prior) AS weighted
  FROM movies WHERE num_ratings >= {m}),
popular AS (
  SELECT row_number() OVER (ORDER BY weighted DESC NULLS LAST, film_id)::INTEGER AS rank_pos,
         film_id, title, avg_rating, num_ratings
  FROM weighted ORDER BY weighted DESC NULLS LAST, film_id LIMIT 100)"""


_FILM_GENRES = """film_genres AS (
  SELECT film_id, genre, pos FROM (
    SELECT film_id, unnest(toks) AS genre, generate_subscripts(toks, 1) AS pos
    FROM (SELECT film_id, string_split(coalesce(genres, ''), '|') AS toks FROM films))
  WHERE genre <> '' AND genre <> '(no genres listed)'
  QUALIFY row_number() OVER (PARTITION BY film_id, genre ORDER BY pos) = 1)"""


def _int(field: str, src: str = "payload") -> str:
    return (f"CASE WHEN ok AND json_type({src}, '$.{field}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract({src}, '$.{field}') AS BIGINT) END")


def _num(field: str, src: str = "payload") -> str:
    return (f"CASE WHEN ok AND json_type({src}, '$.{field}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract({src}, '$.{field}') AS DOUBLE) END")


def _str(field: str, src: str = "payload") -> str:
    return (f"CASE WHEN ok AND json_type({src}, '$.{field}') = 'VARCHAR' "
            f"THEN json_extract_string({src}, '$.{field}') END")


_DECODED = f"""checked AS (
  SELECT *, coalesce(json_valid(payload), false) AS valid FROM feed_messages),
typed AS (
  SELECT *, valid AND (CASE WHEN valid THEN json_type(payload) END) = 'OBJECT' AS ok FROM checked),
decoded_all AS (
  SELECT seq, msg_key, arrived_at, payload, coalesce(ok, false) AS parsed,
         {_int('userId')} AS user_id, {_int('movieId')} AS film_id, {_num('rating')} AS rating,
         {_int('timestamp')} AS ts, {_str('event_type')} AS event_type, {_str('source')} AS source,
         {_str('title')} AS title, {_str('wiki_title')} AS wiki_title, {_str('wiki_user')} AS wiki_user
  FROM typed),
decoded AS (SELECT * FROM decoded_all WHERE parsed),
routed AS (
  SELECT *, coalesce(event_type = 'trending', false) OR coalesce(source = 'wikipedia', false) AS is_trending
  FROM decoded),
rating_events AS (
  SELECT * FROM routed
  WHERE NOT is_trending AND user_id IS NOT NULL AND film_id IS NOT NULL AND rating IS NOT NULL),
trending_events AS (SELECT * FROM routed WHERE is_trending AND film_id IS NOT NULL)"""


def _trending(window_sec: int = 21600, top: int = 40, src: str = "trending_events",
              time_col: str = "arrived_at", seq_col: str = "seq") -> str:
    return f"""timed AS (
  SELECT film_id, title, {seq_col} AS seq, epoch_us({time_col}) // 1000000 AS sec FROM {src}),
live AS (
  SELECT * FROM timed
  WHERE sec BETWEEN (SELECT max(sec) FROM timed) - {window_sec} AND (SELECT max(sec) FROM timed)),
per_film AS (
  SELECT film_id, count(*)::DOUBLE AS score, min(seq) AS first_seq, arg_max_null(title, seq) AS title
  FROM live GROUP BY film_id),
trending AS (
  SELECT row_number() OVER (ORDER BY score DESC, first_seq, film_id)::INTEGER AS rank_pos,
         film_id, title, score
  FROM per_film ORDER BY score DESC, first_seq, film_id LIMIT {top})"""


def _genre_picks(cap: int = 500, top_n: int = 20) -> str:
    return f"""{_FILM_GENRES},
affinity AS (
  SELECT r.user_id, g.genre, sum(r.rating - 3) AS weight, min(r.seq) AS first_seq
  FROM rating_events r JOIN film_genres g USING (film_id)
  WHERE r.rating >= 3.5 GROUP BY r.user_id, g.genre HAVING sum(r.rating - 3) > 0),
top_genres AS (
  SELECT user_id, genre, weight,
         row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, first_seq, genre) AS genre_rank
  FROM affinity QUALIFY genre_rank <= 3),
genre_index AS (
  SELECT genre, film_id, row_number() OVER (PARTITION BY genre ORDER BY film_id) AS pos
  FROM film_genres QUALIFY pos <= {cap}),
seen AS (SELECT DISTINCT user_id, film_id FROM rating_events),
candidates AS (
  SELECT t.user_id, i.film_id, sum(t.weight) AS score, min(t.genre_rank) AS best_rank
  FROM top_genres t JOIN genre_index i USING (genre)
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = t.user_id AND s.film_id = i.film_id)
  GROUP BY t.user_id, i.film_id),
picks AS (
  SELECT c.user_id,
         row_number() OVER (PARTITION BY c.user_id ORDER BY c.score DESC, c.best_rank, c.film_id)::INTEGER
           AS rank_pos,
         c.film_id, f.title, round(c.score, 3) AS score
  FROM candidates c LEFT JOIN films f USING (film_id)
  QUALIFY rank_pos <= {top_n})"""


def _title_key(expr: str, mode: str) -> str:
    t = expr
    if mode == "page":
        t = f"regexp_replace({t}, '(?i)\\s*\\((?:\\d{{4}} )?film\\)\\s*$', '')"
        t = f"regexp_replace({t}, '(?i)\\s*\\((?:\\d{{4}} )?(?:American |British )?film\\)\\s*$', '')"
    t = f"regexp_replace(regexp_replace({t}, '\\s*\\(\\d{{4}}\\)\\s*$', ''), '^\\s+|\\s+$', '', 'g')"
    t = (f"regexp_replace({t}, '(?i)^(.*),\\s+(The|A|An|La|Le|Les|Il|El|Die|Das|Der|Une|Un)$', "
         f"'\\2 \\1')")
    t = f"regexp_replace(lower({t}), '[^a-z0-9 ]', ' ', 'g')"
    return f"trim(regexp_replace({t}, ' +', ' ', 'g'))"


_CHANGES = f"""lines AS (
  SELECT line_no, received_at, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS l FROM page_changes),
data_lines AS (
  SELECT line_no, received_at, regexp_replace(substr(l, 6), '^\\s+|\\s+$', '', 'g') AS payload
  FROM lines WHERE starts_with(l, 'data:')),
checked AS (SELECT *, coalesce(json_valid(payload), false) AS valid FROM data_lines),
typed AS (
  SELECT *, valid AND (CASE WHEN valid THEN json_type(payload) END) = 'OBJECT' AS ok FROM checked),
changes AS (
  SELECT line_no, received_at, {_str('wiki')} AS wiki,
         TRY_CAST({_int('namespace')} AS INTEGER) AS namespace, {_str('type')} AS type,
         {_str('title')} AS title, {_str('user')} AS "user", {_int('timestamp')} AS ts
  FROM typed WHERE ok),
kept AS (
  SELECT * FROM changes
  WHERE coalesce(wiki = 'enwiki' AND namespace = 0 AND type IN ('edit', 'new'), false)),
catalog_keys AS (SELECT film_id, title, {_title_key('title', 'catalog')} AS title_key FROM films),
title_index AS (
  SELECT title_key, min(film_id) AS film_id, arg_min(title, film_id) AS title
  FROM catalog_keys WHERE title_key <> '' GROUP BY title_key),
matched AS (
  SELECT k.line_no, k.received_at, i.film_id, i.title, k.title AS wiki_title, k."user" AS wiki_user
  FROM kept k JOIN title_index i ON i.title_key = {_title_key('k.title', 'page')}
  WHERE k.title IS NOT NULL)"""


def _posters() -> str:
    return """poster AS (SELECT film_id, NULLIF(poster_url, '') AS poster_url FROM film_posters)"""


_LINKS = """trimmed AS (
  SELECT film_id, line_no, regexp_replace(tmdb_ref, '^\\s+|\\s+$', '', 'g') AS tmdb_ref FROM film_links),
links AS (
  SELECT film_id, arg_max(tmdb_ref, line_no) AS tmdb_ref FROM trimmed
  WHERE tmdb_ref IS NOT NULL AND tmdb_ref <> '' GROUP BY film_id)"""

_POSTER_URLS = """final AS (
  SELECT film_id, arg_max_null(tmdb_ref, response_id) AS tmdb_ref,
         arg_max_null(http_status, response_id) AS http_status, arg_max_null(body, response_id) AS body
  FROM poster_responses GROUP BY film_id),
typed AS (
  SELECT *, coalesce(json_valid(body), false)
            AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AS ok FROM final),
urls AS (
  SELECT film_id, tmdb_ref,
         CASE WHEN http_status = 200 AND ok AND json_type(body, '$.poster_path') = 'VARCHAR'
                   AND json_extract_string(body, '$.poster_path') <> ''
              THEN 'https://image.tmdb.org/t/p/w342' || json_extract_string(body, '$.poster_path') END
           AS poster_url
  FROM typed)"""

# -- one statement per result ----------------------------------------------------------------

RATING_LOG_SQL = "SELECT user_id, film_id, rating FROM film_ratings"

CATALOG_WITH_GENRE_LISTS_SQL = f"""WITH {_FILM_GENRES}
SELECT f.film_id, f.title, f.genres AS genres_raw,
       coalesce((SELECT list(g.genre ORDER BY g.pos) FROM film_genres g WHERE g.film_id = f.film_id),
                []::VARCHAR[]) AS genres
FROM films f"""

POSTER_SERVICE_IDS_SQL = f"WITH {_LINKS} SELECT film_id, tmdb_ref FROM links"

ITEM_RATING_STATS_SQL = f"WITH {_STATS} SELECT film_id, avg_rating, num_ratings FROM stats"

CATALOG_VIEW_SQL = f"WITH {_MOVIES} SELECT * FROM movies"

PRIOR_MEAN_SQL = f"WITH {_STATS} SELECT avg(avg_rating) AS prior_mean FROM stats WHERE num_ratings > 0"

WEIGHTED_RATING_SQL = f"WITH {_popular(1000)} SELECT * FROM weighted"

POPULARITY_CHART_SQL = f"WITH {_popular(1000)} SELECT * FROM popular"

RATING_HISTOGRAM_SQL = """SELECT rating, count(*) AS n FROM film_ratings WHERE rating IS NOT NULL
GROUP BY rating ORDER BY rating"""

TOP_GENRES_SQL = f"""WITH {_MOVIES}, {_FILM_GENRES},
totals AS (
  SELECT g.genre, sum(m.num_ratings)::BIGINT AS num_ratings
  FROM movies m JOIN film_genres g USING (film_id) WHERE m.num_ratings > 0 GROUP BY g.genre)
SELECT row_number() OVER (ORDER BY num_ratings DESC, genre)::INTEGER AS rank_pos, genre, num_ratings
FROM totals ORDER BY num_ratings DESC, genre LIMIT 15"""

USER_HISTORY_SQL = """SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, film_id)::INTEGER AS rank_pos,
       film_id, rating
FROM film_ratings WHERE rating >= 4.0 QUALIFY rank_pos <= 10"""

SAMPLE_RATINGS_SQL = """SELECT user_id, film_id, rating, rated_at FROM film_ratings
ORDER BY user_id, film_id, rated_at, rating NULLS FIRST LIMIT 300000"""

ALL_USERS_SQL = "SELECT DISTINCT user_id FROM film_ratings WHERE user_id IS NOT NULL"

CHART_DATA_SQL = f"""WITH {_popular(1000)}, {_FILM_GENRES},
hist AS (SELECT rating, count(*) AS n FROM film_ratings WHERE rating IS NOT NULL GROUP BY rating),
totals AS (
  SELECT g.genre, sum(m.num_ratings) AS num_ratings
  FROM movies m JOIN film_genres g USING (film_id) WHERE m.num_ratings > 0 GROUP BY g.genre),
genres AS (
  SELECT row_number() OVER (ORDER BY num_ratings DESC, genre) AS pos, genre, num_ratings
  FROM totals ORDER BY num_ratings DESC, genre LIMIT 15)
SELECT 'ratings' AS chart, row_number() OVER (ORDER BY rating)::INTEGER AS pos,
       printf('%.1f', rating) AS label, n::DOUBLE AS value FROM hist
UNION ALL SELECT 'genres', pos::INTEGER, genre, num_ratings::DOUBLE FROM genres
UNION ALL SELECT 'popular', rank_pos, title, avg_rating::DOUBLE FROM popular WHERE rank_pos <= 15"""

FEED_STATUS_SQL = f"""WITH {_DECODED},
classified AS (
  SELECT seq,
         CASE WHEN NOT parsed THEN 'bad'
              WHEN coalesce(event_type = 'trending', false) OR coalesce(source = 'wikipedia', false)
                THEN CASE WHEN film_id IS NOT NULL THEN 'trending' ELSE 'bad' END
              WHEN user_id IS NOT NULL AND film_id IS NOT NULL AND rating IS NOT NULL THEN 'rating'
              ELSE 'bad' END AS status,
         parsed
  FROM decoded_all)
SELECT seq, status,
       CASE WHEN NOT parsed THEN 'unparsable' WHEN status = 'bad' THEN 'missing_field' END AS reason
FROM classified"""

DECODED_EVENTS_SQL = f"""WITH {_DECODED}
SELECT seq, msg_key, arrived_at, user_id, film_id, rating, ts, event_type, source, title, wiki_title,
       wiki_user
FROM decoded"""

ROUTES_SQL = f"""WITH {_DECODED}
SELECT seq, CASE WHEN is_trending THEN 'trending' ELSE 'rating' END AS route FROM routed"""

SEEN_ITEMS_SQL = f"WITH {_DECODED} SELECT DISTINCT user_id, film_id FROM rating_events"

GENRE_AFFINITY_SQL = f"WITH {_DECODED}, {_genre_picks()} SELECT * FROM affinity"

TOP_USER_GENRES_SQL = f"""WITH {_DECODED}, {_genre_picks()}
SELECT user_id, genre_rank::INTEGER AS genre_rank, genre, weight FROM top_genres"""

GENRE_INDEX_SQL = f"""WITH {_FILM_GENRES}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY film_id)::INTEGER AS pos, film_id
FROM film_genres QUALIFY pos <= 500"""

GENRE_PICKS_SQL = f"WITH {_DECODED}, {_genre_picks()} SELECT * FROM picks"

TRENDING_SQL = f"WITH {_DECODED}, {_trending()} SELECT * FROM trending"

CHANGE_RECORDS_SQL = f"WITH {_CHANGES} SELECT * FROM changes"

KEPT_CHANGES_SQL = f"WITH {_CHANGES} SELECT * FROM kept"

TITLE_KEYS_SQL = f"""WITH {_CHANGES}
SELECT 'catalog' AS mode, film_id AS ref, title, title_key FROM catalog_keys
UNION ALL
SELECT 'page', line_no, title, {_title_key('title', 'page')} FROM changes WHERE title IS NOT NULL"""

TITLE_INDEX_SQL = f"WITH {_CHANGES} SELECT * FROM title_index"

MATCHED_CHANGES_SQL = f"WITH {_CHANGES} SELECT * FROM matched"

MATCH_FUNNEL_SQL = f"""WITH {_CHANGES},
m AS (SELECT epoch_us(received_at) // 1000000 AS sec FROM matched),
a AS (SELECT coalesce(max(sec), 0) AS as_of FROM m)
SELECT (SELECT count(*) FROM changes) AS scanned, (SELECT count(*) FROM kept) AS kept,
       (SELECT count(*) FROM matched) AS matched,
       (SELECT count(*) FROM m, a WHERE sec BETWEEN as_of - 21600 AND as_of) AS in_window"""

LIVE_TRENDING_SQL = f"""WITH {_CHANGES}, {_trending(src='matched', time_col='received_at', seq_col='line_no')}
SELECT * FROM trending"""

SPEED_VIEW_DAYS = f"""{_DECODED},
keyed AS (SELECT *, datediff('day', DATE '1970-01-01', CAST(arrived_at AS DATE)) AS batch
          FROM decoded_all WHERE msg_key IS NOT NULL),
latest AS (SELECT msg_key, max(batch) AS batch FROM keyed GROUP BY msg_key),
lists AS (
  SELECT msg_key AS view_key, batch, film_id,
         row_number() OVER (PARTITION BY msg_key, batch ORDER BY seq)::INTEGER AS rank_pos
  FROM keyed WHERE film_id IS NOT NULL),
current AS (SELECT l.* FROM lists l JOIN latest t ON l.view_key = t.msg_key AND l.batch = t.batch)"""

WRITTEN_SPEED_VIEW_SQL = f"""WITH {SPEED_VIEW_DAYS}
SELECT view_key, rank_pos, film_id, DATE '1970-01-01' + CAST(batch AS INTEGER) AS batch_day FROM current"""

READ_SPEED_VIEW_SQL = f"""WITH {SPEED_VIEW_DAYS}
SELECT view_key, rank_pos, film_id FROM current WHERE rank_pos <= 20"""

POSTERS_FOR_FILMS_SQL = f"""WITH {_posters()},
ids AS (SELECT film_id FROM films UNION SELECT film_id FROM film_ratings WHERE film_id IS NOT NULL)
SELECT i.film_id, p.poster_url FROM ids i LEFT JOIN poster p USING (film_id)"""

POPULAR_PAGE_SQL = f"""WITH {_popular(1000)}, {_posters()}
SELECT rank_pos, film_id, title, avg_rating, num_ratings, poster_url
FROM popular LEFT JOIN poster USING (film_id) WHERE rank_pos <= 20"""

TRENDING_PAGE_SQL = f"""WITH {_DECODED}, {_trending()}, {_posters()}
SELECT rank_pos, film_id, title, score, poster_url FROM trending LEFT JOIN poster USING (film_id)
WHERE rank_pos <= 12"""

SEARCH_SQL = f"""WITH {_MOVIES}, {_posters()},
hits AS (SELECT * FROM movies WHERE title ILIKE '%the%' ORDER BY num_ratings DESC, film_id LIMIT 20)
SELECT row_number() OVER (ORDER BY num_ratings DESC, film_id)::INTEGER AS rank_pos, film_id, title, genres,
       avg_rating, num_ratings, poster_url
FROM hits LEFT JOIN poster USING (film_id)"""

HISTORY_PAGE_SQL = f"""WITH {_posters()},
history AS ({USER_HISTORY_SQL})
SELECT h.user_id, h.rank_pos, h.film_id, h.rating, f.title, f.genres, p.poster_url
FROM history h LEFT JOIN films f USING (film_id) LEFT JOIN poster p USING (film_id)"""

POSTER_URLS_SQL = f"WITH {_POSTER_URLS} SELECT film_id, tmdb_ref, poster_url FROM urls"

MERGED_POSTERS_SQL = f"""WITH {_POSTER_URLS}
SELECT f.film_id, coalesce(u.poster_url, p.poster_url) AS poster_url
FROM films f LEFT JOIN urls u USING (film_id) LEFT JOIN film_posters p USING (film_id)"""

_TARGETS = f"""{_popular(1000)},
targets AS (
  SELECT film_id FROM popular
  UNION SELECT film_id FROM (SELECT film_id FROM movies ORDER BY num_ratings DESC, film_id LIMIT 3000))"""

POSTER_TARGETS_SQL = f"WITH {_TARGETS} SELECT film_id FROM targets"

_WORKLIST = f"""{_TARGETS}, {_LINKS},
worklist AS (
  SELECT t.film_id, l.tmdb_ref FROM targets t JOIN links l USING (film_id)
  WHERE NOT EXISTS (SELECT 1 FROM film_posters p
                    WHERE p.film_id = t.film_id AND p.poster_url IS NOT NULL AND p.poster_url <> ''))"""

POSTER_WORKLIST_SQL = f"WITH {_WORKLIST} SELECT film_id, tmdb_ref FROM worklist"

ENRICHED_POSTERS_SQL = f"""WITH {_WORKLIST}, {_POSTER_URLS}
SELECT f.film_id,
       coalesce((SELECT u.poster_url FROM urls u JOIN worklist w USING (film_id) WHERE u.film_id = f.film_id),
                p.poster_url) AS poster_url
FROM films f LEFT JOIN film_posters p USING (film_id)"""

LANDED_COUNTS_SQL = """SELECT 'film_ratings' AS table_name, count(*) AS row_count FROM film_ratings
UNION ALL SELECT 'films', count(*) FROM films
UNION ALL SELECT 'film_links', count(*) FROM film_links
UNION ALL SELECT 'film_tags', count(*) FROM film_tags"""

WRITTEN_RATINGS_SQL = "SELECT user_id, film_id, rating, rated_at FROM film_ratings"

KEPT_POSTERS_SQL = "SELECT film_id, poster_url, updated_at FROM film_posters"

RATING_DRIFT_SQL = """WITH months AS (
  SELECT film_id, date_trunc('month', rated_at)::DATE AS month, sum(rating::DOUBLE) AS total, count(*) AS n
  FROM film_ratings WHERE rating IS NOT NULL GROUP BY ALL)
SELECT film_id, month, total / n AS avg_rating, n AS num_ratings,
       sum(total) OVER so_far / sum(n) OVER so_far AS avg_to_date, (sum(n) OVER so_far)::BIGINT AS num_to_date
FROM months WINDOW so_far AS (PARTITION BY film_id ORDER BY month)"""

SIMILAR_FILMS_SQL = """WITH likes AS (
  SELECT DISTINCT user_id, film_id FROM film_ratings SEMI JOIN films USING (film_id) WHERE rating >= 3.5),
fans AS (SELECT film_id, count(*) AS n FROM likes GROUP BY film_id),
pairs AS (
  SELECT a.film_id, b.film_id AS similar_id, count(*) AS common_users
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.film_id <> b.film_id
  GROUP BY ALL HAVING count(*) >= 5),
scored AS (
  SELECT p.*, common_users / (f.n + g.n - common_users) AS similarity
  FROM pairs p JOIN fans f ON f.film_id = p.film_id JOIN fans g ON g.film_id = p.similar_id)
SELECT s.film_id, row_number() OVER (PARTITION BY s.film_id ORDER BY similarity DESC, similar_id)::INTEGER AS rank_pos,
       similar_id, t.title, similarity, common_users
FROM scored s JOIN films t ON t.film_id = s.similar_id QUALIFY rank_pos <= 20"""

LANDED_TOPIC_RATINGS_SQL = f"""WITH {_DECODED}
SELECT DISTINCT user_id, film_id, rating::FLOAT AS rating, make_timestamp(ts * 1000000) AS rated_at
FROM rating_events e WHERE ts IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM film_ratings r WHERE r.user_id = e.user_id AND r.film_id = e.film_id
    AND r.rating = e.rating::FLOAT AND epoch_us(r.rated_at) = e.ts * 1000000)"""

RATING_CONTEXT_SQL = """SELECT user_id, film_id, rating, rated_at,
  count(rating) OVER film AS film_num, avg(rating) OVER film AS film_avg,
  count(rating) OVER person AS user_num, avg(rating) OVER person AS user_avg
FROM film_ratings WHERE rating IS NOT NULL
WINDOW film AS (PARTITION BY film_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  person AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""

DEDUPLICATED_TOPIC_SQL = """SELECT seq, topic_partition, msg_key, payload, arrived_at FROM (
  SELECT *, lag(arrived_at) OVER (PARTITION BY msg_key, payload ORDER BY arrived_at, seq) AS before FROM feed_messages)
WHERE before IS NULL OR arrived_at - before > INTERVAL 10 MINUTES"""

POPULARITY_CUBE_SQL = f"""WITH {_MOVIES}, {_FILM_GENRES},
rated AS (
  SELECT r.rating, date_trunc('month', r.rated_at)::DATE AS month, coalesce(m.year // 10 * 10, -1)::INTEGER AS decade, film_id
  FROM film_ratings r JOIN movies m USING (film_id) WHERE r.rating IS NOT NULL),
by_genre AS (SELECT coalesce(g.genre, '(no genres listed)') AS genre, r.* FROM rated r LEFT JOIN film_genres g USING (film_id))
SELECT genre, decade, month, count(*) AS num_ratings, avg(rating) AS avg_rating
FROM by_genre GROUP BY GROUPING SETS ((genre, decade, month), (genre, decade), (genre, month), (genre))
UNION ALL
SELECT NULL, decade, month, count(*), avg(rating) FROM rated GROUP BY CUBE (decade, month)"""

CLOSEST_TITLES_SQL = f"""WITH {_CHANGES},
page_keys AS (SELECT {_title_key('title', 'page')} AS page_key FROM kept WHERE title IS NOT NULL),
pages AS (
  SELECT page_key, count(*) AS num_changes FROM page_keys
  WHERE page_key <> '' AND page_key NOT IN (SELECT title_key FROM title_index) GROUP BY page_key)
SELECT page_key, num_changes, film_id, title, levenshtein(page_key, title_key)::INTEGER AS distance
FROM pages JOIN title_index
  ON levenshtein(page_key, title_key) <= greatest(length(page_key), length(title_key)) // 8
  AND regexp_replace(page_key, '[^0-9]', '', 'g') = regexp_replace(title_key, '[^0-9]', '', 'g')
QUALIFY row_number() OVER (PARTITION BY page_key ORDER BY distance, film_id) = 1"""

STATEMENTS: dict[str, str] = {
    "read_ratings": RATING_LOG_SQL,
    "read_catalog": CATALOG_WITH_GENRE_LISTS_SQL,
    "read_links": POSTER_SERVICE_IDS_SQL,
    "item_rating_stats": ITEM_RATING_STATS_SQL,
    "enrich_catalog": CATALOG_VIEW_SQL,
    "prior_mean": PRIOR_MEAN_SQL,
    "weighted_rating": WEIGHTED_RATING_SQL,
    "popular_items": POPULARITY_CHART_SQL,
    "rating_histogram": RATING_HISTOGRAM_SQL,
    "top_genres": TOP_GENRES_SQL,
    "user_history": USER_HISTORY_SQL,
    "sample_ratings": SAMPLE_RATINGS_SQL,
    "select_users": ALL_USERS_SQL,
    "chart_data": CHART_DATA_SQL,
    "validate_feed_messages": FEED_STATUS_SQL,
    "read_event_stream": DECODED_EVENTS_SQL,
    "route_events": ROUTES_SQL,
    "seen_items": SEEN_ITEMS_SQL,
    "genre_affinity": GENRE_AFFINITY_SQL,
    "top_user_genres": TOP_USER_GENRES_SQL,
    "genre_index": GENRE_INDEX_SQL,
    "genre_recommendations": GENRE_PICKS_SQL,
    "stream_genre_recommendations": GENRE_PICKS_SQL,
    "trending_items": TRENDING_SQL,
    "stream_trending": TRENDING_SQL,
    "write_speed_view": WRITTEN_SPEED_VIEW_SQL,
    "read_speed_view": READ_SPEED_VIEW_SQL,
    "attach_posters": POSTERS_FOR_FILMS_SQL,
    "popular_page": POPULAR_PAGE_SQL,
    "trending_page": TRENDING_PAGE_SQL,
    "search_items": SEARCH_SQL,
    "user_history_page": HISTORY_PAGE_SQL,
    "poster_urls": POSTER_URLS_SQL,
    "merge_posters": MERGED_POSTERS_SQL,
    "poster_targets": POSTER_TARGETS_SQL,
    "poster_worklist": POSTER_WORKLIST_SQL,
    "poster_enrichment": ENRICHED_POSTERS_SQL,
    "rating_drift": RATING_DRIFT_SQL,
    "similar_films": SIMILAR_FILMS_SQL,
    "land_topic_ratings": LANDED_TOPIC_RATINGS_SQL,
    "rating_context": RATING_CONTEXT_SQL,
    "popularity_cube": POPULARITY_CUBE_SQL,
    "deduplicate_topic": DEDUPLICATED_TOPIC_SQL,
}
