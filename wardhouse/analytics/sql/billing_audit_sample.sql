-- uses: layers/clean_records
SELECT
    treatment_id,
    hospital_unit,
    procedure_name,
    cost,
    count(*) OVER (PARTITION BY hospital_unit, procedure_name) AS stratum_size,
    stratum_size / least(stratum_size, 25) AS weight
FROM kept_treatments
WHERE status = 'COMPLETED'
QUALIFY row_number() OVER (PARTITION BY hospital_unit, procedure_name ORDER BY sha256('42:' || treatment_id)) <= 25
