SELECT id, rating::DOUBLE AS rating FROM film
