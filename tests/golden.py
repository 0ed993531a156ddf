"""A tiny hospital system with known answers (every row is made up for the tests).

The rows exercise the tricky rules: exact repeats, padded twins that survive
de-duplication, NULL and blank keys, entities with no activity, failed and
missing payment statuses, label case variants, unknown references and a
missing cost.
"""

from __future__ import annotations

import os

LANDING_CSV = {
    "patients": """patient_id,first_name,last_name,gender,insurance_provider
P1,Ana,Ruiz,F,NorthCare
P1,Ana,Ruiz,F,NorthCare
P2," Ben ",Okafor,M,
P3,Chen,,F,SouthCare
""",
    "doctors": """doctor_id,first_name,last_name,specialization,hospital_branch
D1,Dana,Weiss,Cardiology,Central
D2,Eli,Stone,Oncology,
D3,Fay,Lund,Pediatrics,East
""",
    "appointments": """appointment_id,patient_id,doctor_id,appointment_date,status
A1,P1,D1,2024-01-01,Completed
A1,P1,D1,2024-01-01,Completed
A2,P1,D1,2024-01-01,completed
A3,P2,D2,2024-01-02,Cancelled
A3,P2,D2,2024-01-02," Cancelled"
A4,,D1,2024-01-02,Completed
A5," ",D1,2024-01-03,Scheduled
A6,P2,D9,2024-01-03,Canceled
A7,P9,D1,,
""",
    "treatments": """treatment_id,appointment_id,treatment_type,cost
TR1,A1,MRI,100.0
TR2,A1,X-Ray,50.5
TR3,A3,MRI,200.0
TR4,A4,MRI,
TR5,A6,,25.25
TR6,A7,X-Ray,10.0
""",
    "billing": """bill_id,treatment_id,bill_date,amount,payment_method,payment_status
B1,TR1,2024-01-05,60.0,Card,Paid
B2,TR1,2024-01-05,40.0,Card,Pending
B3,TR2,2024-01-05,50.5,Card,PAID
B4,TR3,2024-01-06,200.0,Insurance,Failed
B5,TR5,2024-01-06,25.25,Cash,
B6,TR9,2024-01-07,75.0,Cash,Paid
B7,TR4,2024-01-07,,Cash,Paid
""",
}

AUDIT_CSV = """run_id,run_timestamp,source_file,table_name,layer_name,landing_record_count,bronze_record_count,silver_record_count,gold_record_count,duplicate_record_count,rejected_record_count,null_record_count,valid_record_count,data_quality_percentage,pipeline_status,error_message
r1,2024-02-01 06:00:00,patients.csv,patients,source,10,10,10,10,0,0,0,10,100.0,SUCCESS,
r1,2024-02-01 06:00:00,appointments.csv,appointments,source,30,30,27,9,3,3,2,27,90.0,SUCCESS,
r2,2024-02-02 06:00:00,patients.csv,patients,source,0,0,0,0,0,0,0,0,0.0,FAILED,file missing
r2,2024-02-02 06:00:00,appointments.csv,appointments,source,0,0,0,0,0,0,0,0,0.0,FAILED,file missing
r3,2024-02-02 06:00:00,patients.csv,patients,source,10,10,9,9,1,1,2,9,90.0,SUCCESS,
r3,2024-02-02 06:00:00,appointments.csv,appointments,source,20,20,11,8,4,9,6,11,55.0,FAILED,critical rule violated
"""

AUDIT_SCHEMA_DDL = (
    "run_id string, run_timestamp timestamp, source_file string, table_name string, "
    "layer_name string, landing_record_count bigint, bronze_record_count bigint, "
    "silver_record_count bigint, gold_record_count bigint, duplicate_record_count bigint, "
    "rejected_record_count bigint, null_record_count bigint, valid_record_count bigint, "
    "data_quality_percentage double, pipeline_status string, error_message string")


def write_landing(folder: str) -> str:
    """Write the five landing CSV files into ``folder``; returns it."""
    os.makedirs(folder, exist_ok=True)
    for name, text in LANDING_CSV.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def write_audit(folder: str) -> str:
    path = os.path.join(folder, "audit.csv")
    os.makedirs(folder, exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(AUDIT_CSV)
    return path
