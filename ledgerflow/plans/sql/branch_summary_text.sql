-- uses: csv_records
SELECT '[' || concat_ws(',', branch_number, CASE WHEN is_main_office THEN 'MAINOFFICE' ELSE 'BRANCH' END, city, state,
  longitude_text, deposits2010, deposits2011, deposits2012, deposits2013, deposits2014, deposits2015, deposits2016) || ']' AS summary
FROM csv_rows WHERE outcome = 'valid'
