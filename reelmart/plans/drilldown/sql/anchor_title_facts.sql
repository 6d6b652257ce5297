SELECT * FROM star_facts
WHERE show_id IN (SELECT show_id FROM star_facts JOIN (${anchors}) USING (actor_id))
