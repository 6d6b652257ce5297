-- The stored actors with the key under which the name service knows them.
SELECT *, replace((${folded_name}), ' ', '+') AS lookup_key FROM star_actors
