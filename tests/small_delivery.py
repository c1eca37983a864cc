"""A synthetic CSV delivery that passes every quality gate despite containing nulls and a malformed date."""

from pathlib import Path

from wardhouse.config import Environment

FILES = {
    "patients": """\
patient_id,first_name,last_name,gender,date_of_birth,email,phone_number,insurance_type,registration_date
1001,Ana,Diaz,F,1980-02-29,a@example.org,555-0101,PRIVATE,2021-03-01
1002,Bo,Kim,,1955-07-04,b@example.org,555-0102 x12,,2021-03-15
1003,Cy,Oak,M,junk,c@example.org,555-0103,MEDICAID,2023-12-31
""",
    "encounters": """\
encounter_id,patient_id,encounter_timestamp,encounter_type,diagnosis,doctor_id,hospital_unit,status
ENC00001,1001,2025-01-05 08:00:00,EMERGENCY,Fracture,DR100,ORTHOPEDICS,COMPLETED
ENC00002,1001,2025-01-05 17:30:00,EMERGENCY,Fracture,DR100,ORTHOPEDICS,CANCELLED
ENC00003,1002,2025-02-01 00:00:00,INPATIENT,Asthma,DR101,GENERAL,IN_PROGRESS
ENC00004,1002,,OUTPATIENT,Migraine,,,
""",
    "treatments": """\
treatment_id,encounter_id,procedure_name,procedure_date,cost,status
TRT0001,ENC00001,MRI,2025-01-05,1000.10,COMPLETED
TRT0002,ENC00002,MRI,2025-01-06,200.20,COMPLETED
TRT0003,ENC00001,MRI,2025-01-07,500.00,CANCELLED
TRT0004,ENC00003,MRI,2025-02-01,300.00,
TRT0005,ENC00003,X-RAY,2025-02-02,,CANCELLED
TRT0006,ENC00004,SURGERY,2025-02-03,20000.00,SCHEDULED
""",
}


def write_delivery(
    folder: Path, file_format: str = "parquet", **extra_lines: str
) -> Environment:
    """Write the CSVs, appending any extra lines per dataset, and return an environment with its lake under ``folder``."""
    for name, text in FILES.items():
        (folder / f"{name}.csv").write_text(text + extra_lines.get(name, ""))
    return Environment(
        {name: str(folder / f"{name}.csv") for name in FILES},
        str(folder / "lake"),
        file_format,
    )
