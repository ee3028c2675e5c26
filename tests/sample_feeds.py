"""Small made-up feed files for tests, with deliberately dirty lines, and a writer for them."""

from __future__ import annotations

import os

import pandas as pd

# Made-up users CSV files with deliberately dirty lines: byte-order mark, blank
# and space-only lines, quoted fields with commas, bad numbers, short and long
# lines, carriage returns and a header repeated inside a file.
USER_FILES = {
    "dt=2025-01-01/a.csv": [
        "﻿email,numPosts,yearSignup,referred,ipAddress",
        "a@x.example,10,2020,m1|m2,192.0.2.1",
        "",
        "   ",
        '"b@x.example",1e4,2021,"m3, m4",198.51.100.7\r',
        "c@x.example, 42,'2015,,10.0.0.1",
        "d@x.example,2147483648,-5,m5",
        "e@x.example,+7,2019,m6,203.0.113.7,extra",
        "email,numPosts,yearSignup,referred,ipAddress",
        "f@x.example,٤٢,2020,m7,203.0.113.8",
        ",,,,",
    ],
    "dt=2025-01-02/b.csv": [
        "",
        "EMAIL,NUMPOSTS,YEARSIGNUP,REFERRED,IPADDRESS\r",
        "g@y.example,0,1970,  ,192.000.002.9\r",
        'h@y.example,N/A,12.0,"",unknown',
        "i@y.example,-2147483648,2999,|,192.0.2.999",
    ],
}

# Made-up birthday files: headers, NULL markers, blank lines, quotes, odd separators.
BIRTHDAY_FILES = {
    "one.csv": ["id,birthday", "1,2001-06-15", "2,\\N", "\\N,1990-01-01", "", "3,", "x,2001-2-3",
                '"4","2000-01-01"', "5;2001-01-01", "6,2001-01-01,extra", " 7,2001-01-01", "8,1999-12-31\r"],
    "two.csv": ["9,1980-05-05", "10,1970-01-01", "id,birth_date", "2147483648,2001-01-01"],
}


def write_files(root, files) -> pd.DataFrame:
    """Write ``{name: lines}`` under ``root``; returns the (file, line_no, line) rows written."""
    rows = []
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            for line in lines:
                fh.write(line + "\n")
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return pd.DataFrame(rows, columns=["file", "line_no", "line"])
