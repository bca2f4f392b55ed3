"""DuckDB reference queries for the movie ingestion and report jobs."""

from clickloom.plans.lines_sql import feed_fields, is_id

USABLE_RATINGS_CTE = "usable AS (SELECT *, (rated_epoch % 10 + 10) % 10 AS digit FROM movie_ratings WHERE isfinite(rating))"

PARSED_RATING_LINES = rf"""
WITH lines AS ({feed_fields("ratings", "::")} UNION ALL {feed_fields("movies", "::")}),
good AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
           TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS rated_epoch, NULL AS title, NULL AS genres
    FROM lines
    WHERE feed = 'ratings' AND len(f) = 4 AND {is_id("f[1]")} AND {is_id("f[2]")} AND {is_id("f[4]")}
      AND regexp_full_match(f[3], '[0-9]{{1,18}}(\.[0-9]+)?')
    UNION ALL
    SELECT line_id, NULL, TRY_CAST(f[1] AS BIGINT), NULL, NULL, f[2], f[3]
    FROM lines WHERE feed = 'movies' AND len(f) = 3 AND {is_id("f[1]")}
)
SELECT lines.line_id, feed, good.line_id IS NOT NULL AS accepted, good.* EXCLUDE (line_id)
FROM lines LEFT JOIN good ON good.line_id = lines.line_id
"""

RATING_REPORT = f"""
WITH {USABLE_RATINGS_CTE},
totals AS (SELECT movie_id, count(*) AS ratings, sum(rating) / count(*) AS mean_rating FROM usable GROUP BY movie_id)
SELECT movie_id, title, ratings, mean_rating,
       (row_number() OVER (ORDER BY ratings DESC, movie_id))::INTEGER AS popular_place,
       CASE WHEN ratings > 1000
            THEN (row_number() OVER (PARTITION BY ratings > 1000 ORDER BY mean_rating DESC, movie_id))::INTEGER
       END AS best_place
FROM totals LEFT JOIN movies USING (movie_id)
"""

MOST_RATED_MOVIES = f"""
SELECT movie_id, title, ratings, popular_place AS place FROM ({RATING_REPORT}) WHERE popular_place <= 50
"""

GENRE_FREQUENCY = """
SELECT genres, count(DISTINCT movie_id) AS movie_count, count(user_id) AS rating_rows,
       (row_number() OVER (ORDER BY movie_count DESC, genres NULLS FIRST))::INTEGER AS place
FROM movies LEFT JOIN movie_ratings USING (movie_id) GROUP BY genres
"""

SPLIT_LIKES = f"""
WITH {USABLE_RATINGS_CTE}
SELECT user_id, movie_id, rated_epoch,
       CASE WHEN digit <= 5 THEN 'train' WHEN digit <= 7 THEN 'validation' ELSE 'test' END AS split_name,
       (rating >= 4)::INTEGER AS liked
FROM usable
"""

MOVIE_MEAN_ERRORS = f"""
WITH {USABLE_RATINGS_CTE},
history AS (SELECT * FROM usable WHERE digit < 8),
test AS (
    SELECT rating, (SELECT avg(rating) FROM history WHERE movie_id = usable.movie_id) AS prediction,
           (SELECT avg(rating) FROM history) AS baseline
    FROM usable WHERE digit >= 8
)
SELECT count(*) AS test_rows, count(prediction) AS scored_rows, sqrt(avg(pow(rating - prediction, 2))) AS model_rmse,
       sqrt(avg(pow(rating - baseline, 2))) AS baseline_rmse,
       100 * (baseline_rmse - model_rmse) / nullif(baseline_rmse, 0) AS improvement_pct
FROM test
"""
