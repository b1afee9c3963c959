SELECT l.table_name, l.column_name, l.required,
       EXISTS (SELECT 1 FROM information_schema.columns i
               WHERE i.table_name = l.table_name AND i.column_name = l.column_name) AS present
FROM (VALUES
    ('contracts', 'contractid', true), ('contracts', 'registration_date', true),
    ('contracts', 'company', true), ('contracts', 'contract_type', true),
    ('contracts', 'down_payment_usd', true), ('contracts', 'daily_payment_amount_usd', true),
    ('contracts', 'contract_tenor_days', true),
    ('contracts', 'registration_month', false), ('contracts', 'country', false),
    ('contracts', 'gender', false), ('contracts', 'household_size', false),
    ('contracts', 'occupation', false), ('contracts', 'source_of_light', false),
    ('contracts', 'product_family', false), ('contracts', 'baseunit_productname', false),
    ('contracts', 'has_accessory', false), ('contracts', 'contract_value_usd', false),
    ('payments', 'contract_id', true), ('payments', 'pay_month', true), ('payments', 'total_paid', true)
) AS l(table_name, column_name, required)
