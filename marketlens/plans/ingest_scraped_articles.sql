-- Clean scraped rows with a text, one per kept scrape_id.
SELECT * FROM (${clean_scrapes}) WHERE text IS NOT NULL
