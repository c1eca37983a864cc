-- uses: layers/clean_records
SELECT
    grouping(hospital_unit, insurance_type, procedure_name)::INT AS total_level,
    hospital_unit,
    insurance_type,
    procedure_name,
    count(*) AS treatments,
    sum(finite_cost) AS revenue
FROM kept_treatments JOIN kept_patients USING (patient_id)
WHERE status = 'COMPLETED'
GROUP BY CUBE (hospital_unit, insurance_type, procedure_name)
HAVING count(*) > 0
