"""Small source extracts in which nearly every row is an edge case. All personal data is fake."""

NAN = float("nan")
FLOAT_UNSAFE_INT = 9_007_199_254_740_993


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def merge_rows_pairwise(left, right):
    return [
        left_row | right_row for left_row, right_row in zip(left, right, strict=True)
    ]


_EMPLOYEE_ROWS = table(
    "employeeid reportsto lastname title hiredate birthdate",
    (1, None, "Top", "Head", "2001-02-03", "1970-01-01"),
    (2, 1, "Middle", "", "2010-05-22 00:00:00.000", "19700101"),
    (3, 2, " Low ", None, "05/28/1998", None),
    (4, 404, "Unknown boss", "Agent", "2021-02-30", "02/30/2021"),
    (5, 5, "Own boss", "Agent", "", "00000101"),
    (6, 7, "Ring", "Agent", "0001-01-01", " 12/31/1999 "),
    (7, 8, "Ring", "Agent", "9999-12-31T23:59:59.9999999Z", "1/2/2021"),
    (8, 6, "Ring", "Agent", "0000-01-01", "２０２１０１０２"),
    (9, 8, "Below ring", "é" * 255 + "  ", None, "2021"),
    (FLOAT_UNSAFE_INT, 3, "Wide id", "Agent", "2021-03-14 02:30", "2021-01-02Z"),
)

EDGE_CASE_ROWS = {
    "music_employee": _EMPLOYEE_ROWS,
    "goods_employees": [
        {
            **row,
            "notes": "note\t'\"\n" * n,
            "photo": bytes(range(n)) if n % 3 == 0 else None,
        }
        for n, row in enumerate(_EMPLOYEE_ROWS)
    ],
    "music_genre": table(
        "genreid name", (1, "Jig"), (2, "jig"), (3, None), (4, "Unused")
    ),
    "goods_categories": table(
        "categoryid categoryname picture",
        (1, "Tins", b"\x00\xff"),
        (2, None, b""),
        (3, "Bare", None),
    ),
    "music_track": table(
        "trackid name albumid genreid composer unitprice",
        (1, "Same name", 1, 1, "Ana Vel", 0.99),
        (2, "Same name", 1, 1, "Ana Vel", 0.0),
        (3, "😀" * 255, 2, 2, None, -0.0),
        (4, None, None, None, None, NAN),
        (5, "x" * 255 + " ", 2, 3, "", NAN),
        (10, "Lost genre", 1, 99, "ana vel ", None),
        (11, "Never sold", 2, 2, "Bo", 1.5),
        (FLOAT_UNSAFE_INT, "Wide id", 3, 3, "Bo", 1.5),
    ),
    "goods_products": table(
        "productid productname categoryid discontinued leadtime updatedby",
        (1, "Relish", 1, "0", 3, "kim"),
        (2, " Padded ", 2, "0", None, "2021-01-01"),
        (3, "Gone", 1, "1", 0, None),
        (4, None, None, None, 7, ""),
        (10, "Lost category\t", 99, "1 ", 7, "kim"),
        (12, "Never sold", 1, "0", 7, "20210102"),
    ),
    "music_customer": merge_rows_pairwise(
        table(
            "customerid firstname lastname company address city postalcode country",
            (1, "Ida", "Roe", "Acme Foods", "1 Way", "Tor", "007", "Veld"),
            (2, "Ida", "Roe", None, None, "Tor", "007", " VELD "),
            (3, None, "Roe", "ACME FOODS.", "2 Way", None, " 007", ""),
            (4, "Al", "Poe", "Café 😀 Ñu", "", "Ys", "008", None),
            (5, "Bo", "Moe", "Acme Fodos", "3 Way", "Ys", "", "Île"),
            (10, "Cy", "Loe", "  ", "4 Way", "Ys", "007", "ÎLE"),
            (11, "Di", "Koe", "ab", "5 Way", "Ys", "009", "Île"),
            (
                FLOAT_UNSAFE_INT,
                "Ed",
                "Joe",
                "c" * 255 + "   ",
                "6 Way",
                "Ys",
                None,
                "Veld",
            ),
        ),
        table(
            "phone email supportrepid",
            ("555-0100-1", "i@x.example", 1),
            ("(555) 01001", "r@x.example", 3),
            ("n/a", " R@X.example ", 404),
            ("000-000-0000", "", None),
            ("000-000-0000", "", 5),
            ("123456", "none", 6),
            ("123456", "none", 9),
            (None, None, FLOAT_UNSAFE_INT),
        ),
    ),
    "goods_customers": table(
        "customerid companyname contactname address city region postalcode country phone",
        (
            "AAA",
            "Acme Fodos",
            "Ida Roe",
            "1 Way",
            "Tor",
            "TO",
            "007",
            "Veld",
            "555.010.01",
        ),
        ("BBB", "cafe  ñu", "", "7 Way", "Ys", None, "008 ", "veld", None),
        ("1", "Acme Fo", None, None, None, None, "007", None, "777 0100 2"),
        ("", "xy", "Fay", None, None, None, "009", "Île", "77701002"),
        ("ZZZ", "Acme Foods", "Gil", None, None, None, "", "Île", ""),
    ),
    "music_invoice": table(
        "invoiceid customerid invoicedate billingaddress billingcity total entrytime",
        (1, 1, "2022-12-31 23:59:59", "1 Way", "Tor", 2.97, "2023-01-01"),
        (2, 1, "2023-01-01T00:00Z", "9 Way", None, 0.0, "2023-01-01 00:01"),
        (2, 1, "2023-01-01T00:00Z", "9 Way", None, 0.0, "2023-01-01 00:01"),
        (3, 1, " 2023-01-01 ", "8 Way ", "", 1.0101, "2023-03-01"),
        (4, 2, "2023-01-29", None, "Tor", 1.0102, "2023-01-02"),
        (5, 2, "2023-02-26 10:00:00+14:00", None, None, NAN, "junk"),
        (6, 2, "2023-03-27", None, "Tor", None, None),
        (7, 404, "2024-01-01", "Nowhere 😀", None, 5.0, "2024-01-03"),
        (8, None, "2024-03-10 02:30:00", "", "", 5.0, "2024-03-10"),
        (9, 3, "01/02/2021", "Ignored", "Ignored", -1.0, "2021-01-02"),
        (10, 4, "1999-12-31", "", "Ys", 1.0, "2000-01-01"),
        (11, 5, "2031-01-01", "3 Way", "Ys", 1.0, "2024-01-01"),
        (12, 10, "2030-12-31", "4 Way", "Ys", 1.0, "2024-01-01"),
        (13, 11, "2024-02-29", "No lines", "Ys", 0.01, "2024-02-29"),
        (
            FLOAT_UNSAFE_INT,
            FLOAT_UNSAFE_INT,
            "2000-01-01",
            "6 Way",
            "Ys",
            1.0,
            "\t2000-01-01",
        ),
    ),
    "music_invoiceline": table(
        "invoicelineid invoiceid trackid unitprice quantity",
        (1, 1, 1, 0.99, 1),
        (1, 1, 1, 0.99, 1),
        (2, 1, 2, 0.99, 2),
        (3, 2, 1, 1.00005, 1),
        (4, 2, 2, 1.00005, -1),
        (5, 3, 1, 1.0001, 1),
        (6, 3, 2, NAN, 1),
        (7, 4, 3, 1.0001, 1),
        (8, 5, 404, 2.5, 2),
        (9, 6, None, 2.5, None),
        (10, 7, 4, None, 3),
        (11, 8, 5, -0.00005, 1),
        (12, 9, 10, 0.30000000000000004, 0),
        (13, 10, 10, 7.0, 1),
        (14, 11, FLOAT_UNSAFE_INT, 7.0, 1),
        (15, 12, 404, 99999999.99995, 2_000_000),
        (16, FLOAT_UNSAFE_INT, 3, 1e-07, 1),
        (17, 404, 405, 1.0, 1),
        (18, None, 1, 1.0, 1),
        (19, 1, 1, 0.0, 1),
    ),
    "goods_orders": merge_rows_pairwise(
        table(
            "orderid customerid employeeid orderdate requireddate shippeddate",
            (1, "AAA", 3, "2022-12-30", "2023-01-06", "2023-01-06 23:00"),
            (2, "AAA", 6, "2023-01-01", "2023-01-02", "2023-01-03"),
            (2, "AAA", 6, "2023-01-01", "2023-01-02", "2023-01-03"),
            (2, "AAA", 6, "2023-01-01", "2023-01-02", "2023-01-03"),
            (3, "AAA", 9, "2023-01-01", None, "2022-12-31"),
            (4, "AAA", 5, "2023-02-01", "junk", None),
            (5, "AAA", 1, "2024-01-01", "2024-01-08", "2024-01-09"),
            (6, "aaa", 404, "2024-02-01", "2024-02-08", ""),
            (7, "AAA ", None, "2021-02-30", None, None),
            (8, None, 2, "1900-01-01", None, None),
            (9, "", 2, "2099-12-31", "2000-01-01", None),
            (10, "BBB", 2, "2024-12-31", None, None),
            (11, "1", FLOAT_UNSAFE_INT, "2024-12-30", None, None),
        ),
        table(
            "shipvia freight shipaddress shipcity shipcountry entrytime",
            (1, 1.23455, "A", "T", "V", "2023-01-02"),
            (1, NAN, "B", "T", "V", "2023-01-01"),
            (1, NAN, "B", "T", "V", "2023-01-01"),
            (1, NAN, "B", "T", "V", "2023-01-01"),
            (1, None, "A", "T", "V", "2023-01-01"),
            (None, 0.0, "A", "T", "V", None),
            (2, 2.0, "A", None, "V", "2024-02-01"),
            (9, 2.0, None, None, None, "2024-02-01"),
            (2, 2.0, "p" * 256, "c" * 100 + " ", "V", "2021-03-01"),
            (2, 2.0, "é" * 255, "c" * 101, "v" * 100 + "\t", "n/a"),
            (None, 2.0, None, None, None, "2024-12-31"),
            (1, 2.0, None, None, None, "2025-01-01"),
            (1, 2.0, "No lines", None, None, "2026-01-01"),
        ),
    ),
    "goods_order_details": table(
        "orderid productid unitprice quantity discount",
        (1, 1, 10.0, 3, 0.15),
        (1, 1, 10.0, 3, 0.15),
        (1, 1, 10.0, None, 0.0),
        (1, 1, 10.0, None, -0.0),
        (1, 2, 0.3333, 1, 0.05000000074505806),
        (2, 1, 0.0005, -1, 0.1),
        (2, 3, NAN, 2, NAN),
        (2, 3, NAN, 2, NAN),
        (3, 4, 4.439252336448598, 7, None),
        (4, 10, 5.0, 0, 0.00004),
        (5, 1, 5.0, 1, 1.5),
        (5, 404, 0.0005, 1, -1.1),
        (6, 11, None, 1, 0.25),
        (7, 2, 1.0, 1, 0.0),
        (8, 2, 1.0, 1, 0.0),
        (9, 3, 1.0, 1, 0.0),
        (10, 4, 1.0, -50, 0.0),
        (404, 405, 1.0, 1, 0.0),
    ),
}
