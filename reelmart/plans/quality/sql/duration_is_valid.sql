-- The accepted durations: a number, alone or followed by its unit.
regexp_full_match(duration, '[0-9]+( min| Seasons?)?')
