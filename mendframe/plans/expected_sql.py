"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes what the job of the same name in ``jobs`` returns,
over the input tables registered as views named ``wiki_records``,
``film_catalog`` and ``user_ratings``. Tests run both and compare. Jobs
that depend on look-ahead regular expressions (the free-text parsers) have
no entry here; they are checked against a plain-Python model instead.
"""

from mendframe.sources.tables import CATALOG_COLUMNS

CATALOG_DOMAIN_VIOLATIONS = """
SELECT * FROM film_catalog
WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

CATALOG_NULL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count_if({c} IS NULL)::BIGINT AS nulls, "
    f"count({c})::BIGINT AS non_nulls FROM film_catalog"
    for c in CATALOG_COLUMNS
)

CATALOG_FLAG_COUNTS = """
SELECT 'adult' AS column_name, adult AS value, count(*)::BIGINT AS rows FROM film_catalog GROUP BY adult
UNION ALL
SELECT 'video' AS column_name, video AS value, count(*)::BIGINT AS rows FROM film_catalog GROUP BY video
"""

CLEAN_CATALOG = """
SELECT belongs_to_collection,
       CASE WHEN TRY_CAST(budget AS BIGINT) IS NULL THEN error('bad budget') ELSE CAST(budget AS BIGINT) END AS budget,
       genres,
       homepage,
       CASE WHEN id IS NOT NULL AND TRY_CAST(id AS BIGINT) IS NULL THEN error('bad id') ELSE CAST(id AS BIGINT) END AS id,
       imdb_id,
       original_language,
       original_title,
       overview,
       CASE WHEN popularity IS NOT NULL AND TRY_CAST(popularity AS DOUBLE) IS NULL THEN error('bad popularity')
            ELSE CAST(popularity AS DOUBLE) END AS popularity,
       poster_path,
       production_companies,
       production_countries,
       CASE WHEN release_date IS NOT NULL AND TRY_STRPTIME(release_date, '%Y-%m-%d') IS NULL
            THEN error('bad release_date') ELSE CAST(release_date AS DATE) END AS release_date,
       TRY_CAST(revenue AS DOUBLE) AS revenue,
       TRY_CAST(runtime AS DOUBLE) AS runtime,
       spoken_languages,
       status,
       tagline,
       title,
       coalesce(video = 'True', false) AS video,
       TRY_CAST(vote_average AS DOUBLE) AS vote_average,
       TRY_CAST(vote_count AS BIGINT) AS vote_count
FROM film_catalog
-- A missing budget stops the run, whichever columns are asked for.
WHERE CASE WHEN adult IS DISTINCT FROM 'False' THEN false
           WHEN TRY_CAST(budget AS BIGINT) IS NULL THEN error('bad budget') ELSE true END
"""

CATALOG_IMDB_FANOUT = f"""
WITH c AS ({CLEAN_CATALOG})
SELECT imdb_id,
       count(*)::BIGINT AS rows,
       count(DISTINCT id)::BIGINT AS distinct_ids,
       count(DISTINCT row(belongs_to_collection, budget, genres, homepage, id, imdb_id, original_language,
                          original_title, overview, popularity, poster_path, production_companies,
                          production_countries, release_date, revenue, runtime, spoken_languages, status,
                          tagline, title, video, vote_average, vote_count)) = 1 AS identical
FROM c
WHERE imdb_id IS NOT NULL
GROUP BY imdb_id
HAVING count(*) >= 2
"""

RATINGS_TYPED = """
SELECT user_id, movie_id, rating, make_timestamp(epoch_seconds * 1000000) AS rated_at
FROM user_ratings
"""

RATINGS_TABLE = """
SELECT user_id, movie_id, rating, epoch_seconds FROM user_ratings
"""

LOAD_AUDIT = """
SELECT 'ratings' AS table_name, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS rows_written, true AS matches
FROM user_ratings
"""

RATING_GROUP_COUNTS = """
SELECT movie_id, rating, count(user_id)::BIGINT AS ratings
FROM user_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id, rating
"""

RATING_DESCRIBE = """
SELECT count(rating)::BIGINT AS count,
       avg(rating) AS mean,
       stddev_samp(rating) AS std,
       min(rating) AS min,
       quantile_cont(rating, 0.25) AS p25,
       quantile_cont(rating, 0.5) AS p50,
       quantile_cont(rating, 0.75) AS p75,
       max(rating) AS max
FROM user_ratings
"""

RATING_HISTOGRAM = """
WITH v AS (SELECT rating AS x FROM user_ratings WHERE rating IS NOT NULL),
bounds AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
           max(x) AS top
    FROM v
),
bins AS (
    SELECT i::INT AS bin, lo + (i - 1) * ((hi - lo) / 10) AS lower, lo + i * ((hi - lo) / 10) AS upper, top
    FROM bounds, range(1, 11) AS t(i)
)
SELECT bin, lower, upper,
       (SELECT count(*) FROM v
        WHERE (v.x >= lower AND v.x < upper) OR (bin = 10 AND v.x = top))::BIGINT AS rows
FROM bins
"""

RATINGS_SCHEMA_PROFILE = """
SELECT 1 AS position, 'user_id' AS column_name, 'bigint' AS data_type, count(user_id)::BIGINT AS non_nulls FROM user_ratings
UNION ALL SELECT 2, 'movie_id', 'bigint', count(movie_id)::BIGINT FROM user_ratings
UNION ALL SELECT 3, 'rating', 'double', count(rating)::BIGINT FROM user_ratings
UNION ALL SELECT 4, 'epoch_seconds', 'bigint', count(epoch_seconds)::BIGINT FROM user_ratings
UNION ALL SELECT 5, 'src_file', 'string', count(src_file)::BIGINT FROM user_ratings
"""

RATINGS_DUPLICATE_ROWS = """
SELECT user_id, movie_id, rating, epoch_seconds, src_file, count(*)::BIGINT AS copies
FROM user_ratings
GROUP BY user_id, movie_id, rating, epoch_seconds, src_file
HAVING count(*) >= 2
"""

RATINGS_ORPHAN_MOVIES = f"""
WITH ids AS (SELECT DISTINCT id FROM ({CLEAN_CATALOG}))
SELECT movie_id, count(*)::BIGINT AS ratings
FROM user_ratings r
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = r.movie_id)
GROUP BY movie_id
"""

RECORD_KEY_PROFILE = """
SELECT e.key AS key,
       count(*)::BIGINT AS records,
       count_if(e.type = 'VARCHAR')::BIGINT AS string_values,
       count_if(e.type = 'ARRAY')::BIGINT AS array_values,
       count_if(e.type = 'NULL')::BIGINT AS null_values,
       count_if(e.type NOT IN ('VARCHAR', 'ARRAY', 'NULL'))::BIGINT AS other_values
FROM wiki_records, json_each(doc) AS e
GROUP BY e.key
"""

RECORDS_HEAD = "SELECT record_no, src_file, doc FROM wiki_records ORDER BY record_no LIMIT 5"

RECORDS_TAIL = "SELECT record_no, src_file, doc FROM wiki_records ORDER BY record_no DESC LIMIT 5"

RECORDS_SLICE = "SELECT record_no, src_file, doc FROM wiki_records ORDER BY record_no LIMIT 5 OFFSET 10"

RECORD_AT_POSITION = "SELECT record_no, src_file, doc FROM wiki_records ORDER BY record_no LIMIT 1 OFFSET 20"

# Typed catalog columns in order, with the type each takes.
CLEAN_CATALOG_TYPES = (
    ("belongs_to_collection", "string"), ("budget", "bigint"), ("genres", "string"), ("homepage", "string"),
    ("id", "bigint"), ("imdb_id", "string"), ("original_language", "string"), ("original_title", "string"),
    ("overview", "string"), ("popularity", "double"), ("poster_path", "string"),
    ("production_companies", "string"), ("production_countries", "string"), ("release_date", "date"),
    ("revenue", "double"), ("runtime", "double"), ("spoken_languages", "string"), ("status", "string"),
    ("tagline", "string"), ("title", "string"), ("video", "boolean"), ("vote_average", "double"),
    ("vote_count", "bigint"),
)

CATALOG_SCHEMA_PROFILE = f"WITH c AS ({CLEAN_CATALOG})\n" + "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{name}' AS column_name, '{kind}' AS data_type, count({name})::BIGINT AS non_nulls FROM c"
    for i, (name, kind) in enumerate(CLEAN_CATALOG_TYPES)
)

CATALOG_DISTINCT_COUNTS = f"WITH c AS ({CLEAN_CATALOG})\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, "
    f"(count(DISTINCT {name}) + max(CASE WHEN {name} IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values, "
    f"(count(DISTINCT {name}) + max(CASE WHEN {name} IS NULL THEN 1 ELSE 0 END)) = 1 AS constant FROM c"
    for name, _kind in CLEAN_CATALOG_TYPES
)

RECORD_ATTRIBUTES = """
SELECT w.record_no,
       e.key AS key,
       CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_type,
       CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') END AS value_text,
       CASE WHEN e.type = 'ARRAY' THEN json_array_length(e.value)::INT END AS array_size
FROM wiki_records AS w, json_each(w.doc) AS e
"""

# Docs that describe films: a director key and an imdb link, and no episode count.
KEPT_RECORDS = """
SELECT record_no, src_file, doc
FROM wiki_records
WHERE (list_contains(json_keys(doc), 'Director') OR list_contains(json_keys(doc), 'Directed by'))
  AND list_contains(json_keys(doc), 'imdb_link')
  AND NOT list_contains(json_keys(doc), 'No. of episodes')
"""

_KEPT_WITH_ID = f"""
SELECT record_no, doc,
       NULLIF(regexp_extract(CASE WHEN json_type(doc, '$.imdb_link') = 'VARCHAR'
                                  THEN json_extract_string(doc, '$.imdb_link')
                                  ELSE json_extract(doc, '$.imdb_link')::VARCHAR END,
                             'tt[0-9]{{7}}', 0), '') AS imdb_id
FROM ({KEPT_RECORDS})
"""

DUPLICATE_IMDB_RECORDS = f"""
SELECT imdb_id, count(*)::BIGINT AS docs, min(record_no) AS first_record_no, count(DISTINCT doc) = 1 AS identical
FROM ({_KEPT_WITH_ID})
GROUP BY imdb_id
HAVING count(*) >= 2
"""

NON_STRING_VALUES = f"""
WITH kept AS ({_KEPT_WITH_ID}),
clean AS (SELECT * FROM kept WHERE record_no IN (SELECT min(record_no) FROM kept GROUP BY imdb_id)),
typed AS (
    SELECT record_no, 'Box office' AS field, json_type(doc, '$."Box office"') AS t FROM clean
    UNION ALL SELECT record_no, 'Budget', json_type(doc, '$."Budget"') FROM clean
    UNION ALL SELECT record_no, 'Release date', json_type(doc, '$."Release date"') FROM clean
    UNION ALL SELECT record_no, 'Running time', json_type(doc, '$."Running time"') FROM clean
)
SELECT record_no, field,
       CASE t WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' ELSE 'number' END
           AS value_type
FROM typed
WHERE t NOT IN ('VARCHAR', 'NULL')
"""
