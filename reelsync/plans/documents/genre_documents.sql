SELECT id, title AS name, description FROM genre
