-- Display lines of all topics, one per message.  Text that is not UTF-8 is cut, as hex digits, into
-- valid runs and the longest starts of broken characters; each of the latter becomes U+FFFD.
WITH topics AS (
  SELECT topic, "partition", "offset", "key", "value" FROM login_topic
  UNION ALL SELECT topic, "partition", "offset", "key", "value" FROM clean_topic
  UNION ALL SELECT topic, "partition", "offset", "key", "value" FROM stats_topic
), patterns AS (
  SELECT '(?:[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)[89AB].|(?:F0[9AB].|F[123][89AB].|F48.)[89AB].[89AB].)+' AS valid,
    '(?:F0[9AB].|F[123][89AB].|F48.)(?:[89AB].)?|E0[AB].|E[1-9ABCEF][89AB].|ED[89].|..' AS broken
), texts AS (
  SELECT topic, "partition", "offset",
    list_transform(["key", "value"], lambda bytes: CASE WHEN bytes IS NULL THEN NULL ELSE coalesce(try(decode(bytes)), decode(unhex(array_to_string(
      list_transform(regexp_extract_all(hex(bytes), valid || '|' || broken), lambda part: CASE WHEN regexp_full_match(part, valid) THEN part ELSE 'EFBFBD' END), '')))) END) AS t
  FROM topics, patterns
)
SELECT topic, "partition", "offset", t[1] AS key_text, t[2] AS value_text,
  topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) || ': key=' || coalesce(t[1], 'None')
    || ' value=' || coalesce(t[2], 'None') AS line
FROM texts
