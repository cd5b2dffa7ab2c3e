WITH counts AS (
    SELECT 'film' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
                   FROM film) ON COLUMNS(*))
    UNION ALL SELECT 'person' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
                   FROM person) ON COLUMNS(*))
    UNION ALL SELECT 'genre' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
                   FROM genre) ON COLUMNS(*))
    UNION ALL SELECT 'role_type' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
                   FROM role_type) ON COLUMNS(*))
    UNION ALL SELECT 'film_actor' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
                   FROM film_actor) ON COLUMNS(*))
    UNION ALL SELECT 'film_writer' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
                   FROM film_writer) ON COLUMNS(*))
    UNION ALL SELECT 'film_director' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
                   FROM film_director) ON COLUMNS(*))
    UNION ALL SELECT 'film_genre' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
                   FROM film_genre) ON COLUMNS(*))
    UNION ALL SELECT 'person_role' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0"
                   FROM person_role) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
       value[3] AS distinct_count
FROM counts
