-- Chart address of every watched part, the id percent-encoded.
SELECT DISTINCT part_id,
  'https://brokers.example/members/search/PartGraph.aspx?region=0&duration=5&part=' || url_encode(part_id) AS url
FROM watch_parts WHERE part_id IS NOT NULL
