WITH links AS (
    SELECT DISTINCT *, count(*) OVER (PARTITION BY film_id) AS film_links
    FROM {{member_links}}
    WHERE film_id IN (SELECT id FROM film)
)
SELECT entity, id, count(film_id) AS films, coalesce(sum(film_links), 0)::BIGINT AS link_rows
FROM {{entity_rows}} LEFT JOIN links USING (entity, id)
WHERE entity <> 'filmwork'
GROUP BY entity, id
