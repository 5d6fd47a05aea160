-- Typed person records with omitted columns defaulted: score 0, anything else NULL.
WITH r AS (SELECT DISTINCT ON (intake_seq) * FROM person_intake)
SELECT intake_seq,
       CASE WHEN list_contains(given, 'person_id') THEN nullif(person_id, '') END AS person_id,
       CASE WHEN list_contains(given, 'first_name') THEN nullif(first_name, '') END AS first_name,
       CASE WHEN list_contains(given, 'last_name') THEN nullif(last_name, '') END AS last_name,
       CASE WHEN list_contains(given, 'birth_date') THEN CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END END AS birth_date,
       CASE WHEN list_contains(given, 'address') THEN nullif(address, '') END AS address,
       CASE WHEN list_contains(given, 'email') THEN nullif(email, '') END AS email,
       CASE WHEN list_contains(given, 'password') THEN nullif(password, '') END AS password,
       CASE WHEN list_contains(given, 'licence_classes') THEN nullif(licence_classes, '') END AS licence_classes,
       CASE WHEN list_contains(given, 'score') THEN CASE WHEN regexp_full_match(score, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(round(TRY_CAST(trim(score) AS DECIMAL(38,10)), 0) AS BIGINT) END ELSE 0 END AS score,
       CASE WHEN list_contains(given, 'badge_no') THEN CASE WHEN regexp_full_match(badge_no, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(round(TRY_CAST(trim(badge_no) AS DECIMAL(38,10)), 0) AS BIGINT) END END AS badge_no,
       CASE WHEN list_contains(given, 'rank') THEN nullif(rank, '') END AS rank,
       CASE WHEN list_contains(given, 'department') THEN nullif(department, '') END AS department,
       CASE WHEN list_contains(given, 'kind') THEN nullif(kind, '') END AS kind
FROM r
