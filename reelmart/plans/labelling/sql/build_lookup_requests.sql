SELECT lookup_key,
       'https://names.example/gender?name='
           || url_encode(lookup_key).replace('%2B', '+').replace('%2A', '*').replace('~', '%7E')
           AS url,
       count(*) AS actors
FROM (${keyed_actors})
WHERE full_name IS NOT NULL
GROUP BY ALL
