SELECT * FROM star_actors ANTI JOIN (${anchors}) USING (actor_id) WHERE gender = 'female'
