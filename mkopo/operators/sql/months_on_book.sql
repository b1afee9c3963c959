SELECT contract_id, company, month, start_m AS vintage, reg AS registration_date,
       mob AS months_on_book, tenor_m AS tenor_months, expected::DOUBLE AS expected_payment,
       paid::DOUBLE AS total_paid, paid_raw::DOUBLE AS total_paid_raw,
       product_family, baseunit_productname
FROM book
