-- Every raw row cleaned, repeats included.
-- uses: respelled_rows
SELECT * REPLACE (
    CASE WHEN supplier_name IN ('Abc Pvt Ltd', 'Abc Private Limited', 'Abc Pvt. Ltd.') THEN 'ABC Pvt Ltd'
         ELSE supplier_name END AS supplier_name,
    coalesce(carrier, 'Unknown') AS carrier,
    coalesce(remarks, 'No Remarks') AS remarks,
    coalesce(inspection_status, 'Pending') AS inspection_status)
FROM respelled_rows
