-- Every rule each raw person record breaks after typing and defaults, each once.
WITH r AS (SELECT DISTINCT ON (intake_seq) * FROM person_intake),
d AS (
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
)
SELECT DISTINCT intake_seq, column_name, rule FROM (
  SELECT intake_seq, 'birth_date', 'cast' FROM r WHERE nullif(birth_date, '') IS NOT NULL AND (CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END) IS NULL
  UNION ALL SELECT intake_seq, 'score', 'cast' FROM r WHERE nullif(score, '') IS NOT NULL AND (CASE WHEN regexp_full_match(score, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(round(TRY_CAST(trim(score) AS DECIMAL(38,10)), 0) AS BIGINT) END) IS NULL
  UNION ALL SELECT intake_seq, 'badge_no', 'cast' FROM r WHERE nullif(badge_no, '') IS NOT NULL AND (CASE WHEN regexp_full_match(badge_no, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(round(TRY_CAST(trim(badge_no) AS DECIMAL(38,10)), 0) AS BIGINT) END) IS NULL
  UNION ALL SELECT intake_seq, 'person_id', 'required' FROM d WHERE person_id IS NULL
  UNION ALL SELECT intake_seq, 'first_name', 'required' FROM d WHERE first_name IS NULL
  UNION ALL SELECT intake_seq, 'last_name', 'required' FROM d WHERE last_name IS NULL
  UNION ALL SELECT intake_seq, 'birth_date', 'required' FROM d WHERE birth_date IS NULL
  UNION ALL SELECT intake_seq, 'address', 'required' FROM d WHERE address IS NULL
  UNION ALL SELECT intake_seq, 'email', 'required' FROM d WHERE email IS NULL
  UNION ALL SELECT intake_seq, 'password', 'required' FROM d WHERE password IS NULL
  UNION ALL SELECT intake_seq, 'kind', 'required' FROM d WHERE kind IS NULL
  UNION ALL SELECT intake_seq, 'person_id', 'width' FROM d WHERE strlen(person_id) > 11
  UNION ALL SELECT intake_seq, 'first_name', 'width' FROM d WHERE strlen(first_name) > 20
  UNION ALL SELECT intake_seq, 'last_name', 'width' FROM d WHERE strlen(last_name) > 20
  UNION ALL SELECT intake_seq, 'address', 'width' FROM d WHERE strlen(address) > 50
  UNION ALL SELECT intake_seq, 'email', 'width' FROM d WHERE strlen(email) > 50
  UNION ALL SELECT intake_seq, 'password', 'width' FROM d WHERE strlen(password) > 20
  UNION ALL SELECT intake_seq, 'licence_classes', 'width' FROM d WHERE strlen(licence_classes) > 30
  UNION ALL SELECT intake_seq, 'rank', 'width' FROM d WHERE strlen(rank) > 10
  UNION ALL SELECT intake_seq, 'department', 'width' FROM d WHERE strlen(department) > 30
  UNION ALL SELECT intake_seq, 'kind', 'width' FROM d WHERE strlen(kind) > 10
  UNION ALL SELECT intake_seq, 'score', 'width' FROM d WHERE score >= 10000000000 OR score <= -10000000000
  UNION ALL SELECT intake_seq, 'badge_no', 'width' FROM d WHERE badge_no >= 10000000000 OR badge_no <= -10000000000
  UNION ALL SELECT intake_seq, 'person_id', 'birth_number' FROM d WHERE person_id IS NOT NULL AND NOT regexp_full_match(person_id, '[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])/?[0-9]{3,4}')
  UNION ALL SELECT intake_seq, 'email', 'email' FROM d WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9.\\]+@[A-Za-z]+\.[A-Za-z]+')
  UNION ALL SELECT intake_seq, 'kind', 'enum' FROM d WHERE kind IS NOT NULL AND kind NOT IN ('citizen', 'officer')
  UNION ALL SELECT intake_seq, 'kind', 'officer_fields' FROM d WHERE NOT (kind IS NULL OR (kind = 'citizen' AND badge_no IS NULL AND rank IS NULL AND department IS NULL) OR (kind = 'officer' AND badge_no IS NOT NULL AND rank IS NOT NULL AND department IS NOT NULL))
  UNION ALL SELECT intake_seq, 'person_id', 'primary_key' FROM d WHERE person_id IS NULL OR person_id IN (SELECT person_id FROM people WHERE person_id IS NOT NULL) OR intake_seq > (SELECT min(d2.intake_seq) FROM d d2 WHERE d2.person_id = d.person_id)
  UNION ALL SELECT intake_seq, 'badge_no', 'unique' FROM d WHERE badge_no IS NOT NULL AND (badge_no IN (SELECT badge_no FROM people WHERE badge_no IS NOT NULL) OR intake_seq > (SELECT min(d2.intake_seq) FROM d d2 WHERE d2.badge_no = d.badge_no))
) AS f(intake_seq, column_name, rule)
