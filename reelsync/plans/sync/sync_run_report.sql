WITH changed AS (SELECT * FROM {{row_cursors}} WHERE read_back > TIMESTAMPTZ '2024-07-01 00:00:00+00'),
hits AS (SELECT * FROM {{member_links}} SEMI JOIN changed USING (entity, id) WHERE film_id IN (SELECT id FROM film)),
ends AS (SELECT * FROM changed QUALIFY row_number() OVER (PARTITION BY entity ORDER BY read_back DESC, id DESC) = 1)
SELECT feeds.entity,
       (SELECT count(*) FROM changed WHERE entity = feeds.entity) AS found,
       (SELECT count(DISTINCT film_id) FROM hits WHERE entity = feeds.entity) AS cascaded_films,
       ends.cursor_text AS next_cursor, ends.id AS next_id
FROM (VALUES ('filmwork'), ('person'), ('genre')) feeds (entity) LEFT JOIN ends USING (entity)
