"""A minimal set of flat CSV extracts that passes every data quality check. All data is synthetic."""

import json
from pathlib import Path

from tests.builders import SCHOOL_DAYS

FILES = {
    "attendance/Schools.csv": [
        "School Code,School Name,School Level,Cluster,Title I",
        "SC1,North,High,Hill,True",
    ],
    "attendance/calendar.csv": [
        "calendar_date,school_year,term,is_school_day,day_of_week",
        *(f"{day},2025-26,Q1,True," for day in SCHOOL_DAYS),
    ],
    "attendance/students.csv": [
        "student_id,first_name,last_name,school_code,grade_level,enrollment_date,withdrawal_date",
        "1,Quolum,Yalsabvor,SC1,9,2025-09-01,",
    ],
    "attendance/attendance_daily.csv": [
        "student_id,school_code,attendance_date,attendance_status,absence_type,source_system,extract_ts",
        *(f"1,SC1,{day},P,,ROLL,{day}T23:00:00" for day in SCHOOL_DAYS),
    ],
    "diagnosis/facilities.csv": [
        "facility_id,facility_name,facility_type,city,county",
        "F1,East,Clinic,Town,Shire",
    ],
    "diagnosis/encounters.csv": [
        "encounter_id,facility_id,encounter_date,patient_age,patient_sex,encounter_type,primary_dx_code,"
        "source_system,extract_ts",
        "V1,F1,2025-07-07,30,F,Booked,I10,CHART,2025-07-08T02:00:00",
        "V2,F1,2026-01-05,3,M,Booked,j111,CHART,2026-01-06T02:00:00",
    ],
    "surveillance/week.json": [
        json.dumps(
            {
                "result": 1,
                "epidata": [
                    {"region": "zr", "epiweek": 202601, "release_date": "2026-01-16"}
                ],
            }
        )
    ],
    "reference/diagnoses.csv": [
        "icd10_code,description,category,is_influenza",
        "J11.1,Flu,Airways,true",
        "I10,Pressure,Heart,false",
    ],
    "reference/store_xref.csv": [
        "store_id,store_name,city,retail_store_no,cafe_location,auto_shop_code,gl_entity,card_merchant_id,"
        "cafe_merchant_id,sales_tax_rate",
        'S1,Store,"Ñoul, ""Old"" Town",01,nook,A1,601,551,QM-1,0.10',
    ],
    "reference/accounts.csv": [
        "account,account_name,department,is_revenue",
        "51,Floor,Retail,true",
        "52,Counter,Café,true",
        "53,Workshop,Auto Center,true",
    ],
    "reference/processors.csv": [
        "processor,description,contract_fee_rate,usual_lag_business_days",
        "ZELVOPAY,Cards,0,1",
        "MIRETAB,Café cards,0,2",
        "ORVAULT,Cash,0,1",
    ],
    "retail/products.csv": [
        "sku,description,category,unit_cost,list_price",
        "7,Wiper,Tools,6.00,10.00",
    ],
    "retail/price_book.csv": ["sku,effective_date,price", "00000007,2025-01-01,10.00"],
    "retail/auto_part_xref.csv": [
        "vendor_part_no,store_sku,last_updated_by",
        "KV-100,7,desk",
    ],
    "retail/retail_pos_lines.csv": [
        "txn_id,store_no,register_no,txn_ts,sku,item_description,qty,unit_price,line_discount,line_amount,tender_type",
        "T1,01,1,2026-01-05T10:00:00,7,Wiper,1,12.00,0,12.00,CARD",
    ],
    "retail/cafe_menu.csv": [
        "item_code,item_name,menu_price,food_cost_pct",
        "TEA,Tea,2.00,0.25",
    ],
    "retail/cafe_shift_sales.csv": [
        "location,business_date,shift,item_code,item_name,qty_sold,gross_sales",
        "nook,01/05/2026,AM,tea,Tea,5,10.00",
    ],
    "retail/cafe_shift_tenders.csv": [
        "location,business_date,shift,card_total,cash_total,batch_date,closed_by",
        "nook,01/05/2026,AM,6.00,5.00,01/05/2026,timer",
    ],
    "retail/auto_work_order_lines.csv": [
        "wo_number,shop_code,closed_at,line_no,line_type,item_code,description,qty,amount,payment_method",
        "W1,A1,1/5/2026 3:42 PM,1,PART,KV-100,Wiper,1,$10.00,VISA",
    ],
    "retail/inventory_movements.csv": [
        "item_no,location,movement_type,movement_date,qty,reference",
        "7,01,AUTO_ISSUE,2026-01-05,-1,W1",
    ],
    "retail/gl_journal.csv": [
        "entity,posting_date,account,account_name,description,debit,credit,source",
        "601,20260105,51,,,0,12.00,TILLS",
        "601,20260105,52,,,0,10.00,COUNTER",
        "601,20260105,53,,,0,10.00,WORKSHOP",
    ],
    "retail/bank_transactions.csv": [
        "post_date,description,amount,type",
        "2026-01-06,ZELVOPAY CARD NET MID 551 BATCH 0105,24.20,CREDIT",
        "2026-01-07,MIRETAB PAY DEP QM-1 BD 20260105,6.00,CREDIT",
    ],
}


def write_extracts(output_dir: Path, **extra_line_by_stem: str) -> str:
    """Write the extracts, appending a line to each file whose stem is passed as a keyword argument.

    The wiper is sold above list price and the cash deposit is missing; both are non-blocking findings.
    """
    for relative_path, lines in FILES.items():
        path = output_dir / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        extra_lines = (
            [extra_line_by_stem[path.stem]] if path.stem in extra_line_by_stem else []
        )
        path.write_text(
            "".join(f"{line}\n" for line in [*lines, *extra_lines]), encoding="utf-8"
        )
    return str(output_dir)
