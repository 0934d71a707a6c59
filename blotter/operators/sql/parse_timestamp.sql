-- Each row's date text and its parse (12-hour, month first, anything else null).
SELECT id, date AS date_text,
  CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2} [AaPp][Mm]')
       THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS date
FROM incidents
