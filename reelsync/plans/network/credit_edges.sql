-- The distinct credits between existing films and persons, without those of the placeholder.
SELECT DISTINCT film_id, person_id
FROM {{credit_links}} JOIN film f ON f.id = film_id JOIN person p ON p.id = person_id
WHERE p.first_name IS DISTINCT FROM 'Unknown' OR p.last_name IS DISTINCT FROM 'Performer'
