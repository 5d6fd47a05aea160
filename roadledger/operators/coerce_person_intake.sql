-- Raw person records typed to the people columns, with the columns that failed to convert.
WITH r AS (SELECT DISTINCT ON (intake_seq) * FROM person_intake)
SELECT intake_seq,
       nullif(person_id, '') AS person_id,
       nullif(first_name, '') AS first_name,
       nullif(last_name, '') AS last_name,
       CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date,
       nullif(address, '') AS address,
       nullif(email, '') AS email,
       nullif(password, '') AS password,
       nullif(licence_classes, '') AS licence_classes,
       CASE WHEN regexp_full_match(score, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(round(TRY_CAST(trim(score) AS DECIMAL(38,10)), 0) AS BIGINT) END AS score,
       CASE WHEN regexp_full_match(badge_no, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(round(TRY_CAST(trim(badge_no) AS DECIMAL(38,10)), 0) AS BIGINT) END AS badge_no,
       nullif(rank, '') AS rank,
       nullif(department, '') AS department,
       nullif(kind, '') AS kind,
       list_filter([
         CASE WHEN nullif(birth_date, '') IS NOT NULL AND (CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END) IS NULL THEN 'birth_date' END,
         CASE WHEN nullif(score, '') IS NOT NULL AND (CASE WHEN regexp_full_match(score, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(round(TRY_CAST(trim(score) AS DECIMAL(38,10)), 0) AS BIGINT) END) IS NULL THEN 'score' END,
         CASE WHEN nullif(badge_no, '') IS NOT NULL AND (CASE WHEN regexp_full_match(badge_no, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN TRY_CAST(round(TRY_CAST(trim(badge_no) AS DECIMAL(38,10)), 0) AS BIGINT) END) IS NULL THEN 'badge_no' END
       ], lambda x: x IS NOT NULL) AS cast_failures
FROM r
