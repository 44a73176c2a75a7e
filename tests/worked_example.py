"""Test data for eleven synthetic patients, one per rule, with expected datasets that can be verified by hand.

p01 has unsorted outcomes, a duplicate visit and a visit after diagnosis. p02 is diagnosed at the
first visit and p08 before it. p03's first row is ambiguous. p04 has a same-day tie and two
diagnosis visits. p05 has no diagnosis visit and p06 has no visits. p07 has invalid and unpadded
dates and malformed flags. The flags of p09 and p10 sum to 0 and 2, respectively. p11 has no outcome.
"""

from __future__ import annotations

import csv
from pathlib import Path

OUTCOMES = """\
eid,event_dt,CKD,Cardiac_Fibrosis,MASH,Pulmonary_fibrosis,SSc_Connective_Tissue,Crohns_Disease,Fibrosis_of_Skin
p01,2012-01-01,0,0,1,0,0,0,0
p01,2010-05-01,1,0,0,0,0,0,0
p02,2011-03-03,0,0,1,0,0,0,0
p03,2009-01-01,1,0,1,0,0,0,0
p03,2010-01-01,1,0,0,0,0,0,0
p04,2008-06-06,0,0,0,0,0,1,0
p04,2008-06-06,0,0,0,0,0,0,1
p05,2013-07-07,0,0,0,0,0,0,1
p06,2014-01-01,0,1,0,0,0,0,0
p07,not-a-date,1,0,0,0,0,0,0
p07,2015-2-3,x,,0.9,1.0,0,0,0
p08,2001-01-01,0,0,0,0,1,0,0
p09,2005-05-05,0,0,0,0,0,0,0
p10,2006-06-06,2,0,0,0,0,0,0
,2007-07-07,1,0,0,0,0,0,0
"""

VISITS = """\
eid,event_dt,A010,I420,I421,K050,N18,31.0.0
p01,2008-01-01,1,0,0,0,0,1
p01,2009-01-01,0,0,1,0,0,1
p01,2009-01-01,0,0,1,0,0,1
p01,2010-05-01,0,0,0,0,1,1
p01,2011-01-01,0,1,0,0,0,1
p02,2011-03-03,1,0,0,0,0,0
p02,2012-03-03,0,0,0,1,0,0
p03,2000-01-01,1,0,0,0,0,1
p04,2007-01-01,0,0,0,1,0,
p04,2008-06-06,1,0,0,0,0,
p04,2008-06-06,0,0,1,0,0,
p05,2012-01-01,1,0,0,0,0,-7
p05,2014-01-01,1,0,0,0,0,-7
p07,2014-12-31,1,0,0,0,0,0
p07,2015-02-03,0,0,1,0,0,0
p07,2013-02-30,1,0,0,0,0,0
p08,2002-01-01,1,0,0,0,0,1
p11,2003-01-01,1,0,0,0,0,0
"""

MULTICLASS_HEADER = (
    "eid,event_dt,diagnosis_event_dt,first_raw_event_dt,record_type,disease,class_id,"
    "CKD,Cardiac_Fibrosis,MASH,Pulmonary_fibrosis,SSc_Connective_Tissue,Crohns_Disease,Fibrosis_of_Skin,"
    "A010,I421,K050,31.0.0"
)

MULTICLASS_LINES = [
    "p01,2008-01-01,2010-05-01,2008-01-01,x_row,CKD,0,1,0,0,0,0,0,0,1,0,0,1",
    "p01,2009-01-01,2010-05-01,2008-01-01,x_row,CKD,0,1,0,0,0,0,0,0,0,1,0,1",
    "p01,2009-01-01,2010-05-01,2008-01-01,x_row,CKD,0,1,0,0,0,0,0,0,0,1,0,1",
    "p01,2010-05-01,2010-05-01,2008-01-01,y_row,CKD,0,1,0,0,0,0,0,0,0,0,0,1",
    "p04,2007-01-01,2008-06-06,2007-01-01,x_row,Crohns_Disease,5,0,0,0,0,0,1,0,0,0,1,",
    "p04,2008-06-06,2008-06-06,2007-01-01,y_row,Crohns_Disease,5,0,0,0,0,0,1,0,0,1,0,",
    "p04,2008-06-06,2008-06-06,2007-01-01,y_row,Crohns_Disease,5,0,0,0,0,0,1,0,1,0,0,",
    "p05,2012-01-01,2013-07-07,2012-01-01,x_row,Fibrosis_of_Skin,6,0,0,0,0,0,0,1,1,0,0,-7",
    "p07,2014-12-31,2015-02-03,2014-12-31,x_row,Pulmonary_fibrosis,3,0,0,0,1,0,0,0,1,0,0,0",
    "p07,2015-02-03,2015-02-03,2014-12-31,y_row,Pulmonary_fibrosis,3,0,0,0,1,0,0,0,0,1,0,0",
]

# Expected (case count, control count, row count) for each case/control dataset.
CASE_CONTROL_SUMMARY = {
    "CKD": (1, 5, 14),
    "Cardiac_Fibrosis": (0, 6, 15),
    "MASH": (0, 5, 13),
    "Pulmonary_fibrosis": (1, 5, 15),
    "SSc_Connective_Tissue": (0, 5, 14),
    "Crohns_Disease": (1, 5, 15),
    "Fibrosis_of_Skin": (1, 5, 14),
}


def write_inputs(
    input_dir: Path, outcomes: str = OUTCOMES, visits: str = VISITS
) -> tuple[str, str]:
    """Write the outcomes and visits CSV files and return their paths."""
    (input_dir / "outcomes.csv").write_text(outcomes, newline="")
    (input_dir / "visits.csv").write_text(visits, newline="")
    return str(input_dir / "outcomes.csv"), str(input_dir / "visits.csv")


def read_csv_output(output_dir: Path) -> tuple[str, list[str]]:
    """Read a directory's CSV part files without Spark and return their shared header and sorted data lines."""
    headers, lines = set(), []
    for part_file in output_dir.glob("part-*.csv"):
        with part_file.open(newline="") as file:
            header, *rows = (",".join(row) for row in csv.reader(file))
        headers.add(header)
        lines += rows
    assert len(headers) == 1
    return headers.pop(), sorted(lines)
