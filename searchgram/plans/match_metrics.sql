-- All events, and events holding a live search.
SELECT count(*) AS events,
       count(*) FILTER (WHERE regexp_matches(try(decode(body)), '\?Input=[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]')) AS searches
FROM log_events
