-- Enriches a relation named raw: the 27 invoice columns and a snapshot date.
WITH typed AS (
    SELECT * REPLACE (
        if(regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d') AND invoice_date > '0001',
            try_cast(invoice_date AS DATE), NULL) AS invoice_date,
        if(regexp_full_match(posting_date, '\d{4}-\d\d-\d\d') AND posting_date > '0001',
            try_cast(posting_date AS DATE), NULL) AS posting_date,
        if(regexp_full_match(due_date, '\d{4}-\d\d-\d\d') AND due_date > '0001',
            try_cast(due_date AS DATE), NULL) AS due_date,
        if(regexp_full_match(payment_date, '\d{4}-\d\d-\d\d') AND payment_date > '0001',
            try_cast(payment_date AS DATE), NULL) AS payment_date,
        if(regexp_full_match(discount_due_date, '\d{4}-\d\d-\d\d') AND discount_due_date > '0001',
            try_cast(discount_due_date AS DATE), NULL) AS discount_due_date),
        CASE WHEN currency = 'EUR' THEN 1.0721 WHEN currency = 'MXN' THEN 0.0572 WHEN currency IS NOT NULL THEN 1 END::DOUBLE AS fx_rate_used
    FROM raw
), valued AS (
    SELECT *,
        (round_even(invoice_amount::DOUBLE * fx_rate_used * 100, 0)::BIGINT * 0.01)::DECIMAL(18,2) AS invoice_amount_usd,
        (round_even(amount_paid::DOUBLE * fx_rate_used * 100, 0)::BIGINT * 0.01)::DECIMAL(18,2) AS amount_paid_usd,
        (round_even(discount_amount::DOUBLE * fx_rate_used * 100, 0)::BIGINT * 0.01)::DECIMAL(18,2) AS discount_usd,
        lag(invoice_amount) OVER in_turn AS amount_before,
        lag(posting_date) OVER in_turn AS posted_before,
        coalesce(status, '') AS state,
        coalesce(invoice_amount > amount_paid AND status IS DISTINCT FROM 'Voided', false) AS unsettled
    FROM typed
    WINDOW in_turn AS (
        PARTITION BY vendor_num
        ORDER BY posting_date, invoice_num, document_type, vendor_name, company_code, invoice_date,
            fiscal_year, fiscal_period, due_date, payment_date, invoice_reference, po_number,
            gl_account, cost_center, expense_type, invoice_amount, discount_terms, discount_amount,
            discount_due_date, discount_captured, amount_paid, currency, payment_method,
            payment_terms, payment_block, status)
), flagged AS (
    SELECT *,
        if(state IN ('Open', 'Overdue', 'Blocked', 'In Review', 'Voided', 'Partially Paid'), NULL, payment_date - posting_date)::INT AS days_to_pay,
        if(invoice_amount < amount_paid, 0, invoice_amount - amount_paid)::DECIMAL(18,2) AS outstanding_amount,
        if(invoice_amount_usd < amount_paid_usd, 0, invoice_amount_usd - amount_paid_usd)::DECIMAL(18,2) AS outstanding_amount_usd,
        (unsettled AND due_date < snapshot) IS TRUE AS is_overdue,
        if(is_overdue, snapshot - due_date, NULL)::INT AS days_past_due,
        CASE WHEN NOT is_overdue THEN 'Current' WHEN days_past_due <= 30 THEN '0-30 Days' WHEN days_past_due <= 60 THEN '31-60 Days'
             WHEN days_past_due <= 90 THEN '61-90 Days' ELSE '90+ Days' END AS aging_bucket,
        (discount_terms LIKE '%2/10%' AND discount_amount > 0 AND discount_due_date IS NOT NULL) IS TRUE AS is_discount_eligible,
        (is_discount_eligible AND state = 'Paid' AND payment_date <= discount_due_date) IS TRUE AS discount_captured_calc,
        (is_discount_eligible AND (state = 'Paid' AND payment_date > discount_due_date
            OR outstanding_amount > 0 AND discount_due_date < snapshot)) IS TRUE AS discount_missed_calc,
        if(discount_captured_calc, discount_usd, 0) AS captured_discount_value,
        if(discount_missed_calc, discount_usd, 0) AS missed_discount_value,
        regexp_matches(po_number, '[^\t-\r\x85\pZ]') IS TRUE AS is_po_based,
        is_po_based AND state IN ('Blocked', 'In Review') AS has_po_exception,
        is_po_based AND NOT has_po_exception AS first_pass_match,
        (state = 'Paid' AND payment_date > due_date) IS TRUE AS late_payment_flag,
        (state = 'Blocked' AND posting_date < snapshot - 30) IS TRUE AS blocked_over_30_days,
        (state = 'In Review' AND posting_date < snapshot - 15) IS TRUE AS in_review_over_15_days,
        discount_missed_calc AS missed_discount_flag,
        (vendor_num IS NOT NULL AND invoice_amount = amount_before AND posting_date <= posted_before + 30) IS TRUE AS duplicate_risk_flag,
        month(posting_date)::INT AS posting_month_num,
        strftime(posting_date, '%b') AS posting_month_name,
        strftime(posting_date, '%b %Y') AS posting_month_label
    FROM valued
), labelled AS (
    SELECT *,
        CASE WHEN blocked_over_30_days THEN ['Blocked Over 30 Days', 'Red']
             WHEN in_review_over_15_days THEN ['In Review Over 15 Days', 'Amber']
             WHEN missed_discount_flag THEN ['Missed Discount', 'Amber']
             WHEN duplicate_risk_flag THEN ['Duplicate Risk', 'Yellow']
             WHEN late_payment_flag THEN ['Late Payment', 'Yellow']
             WHEN is_overdue THEN ['Overdue Invoice', 'Red']
             WHEN state = 'Voided' THEN ['Voided Invoice', 'Yellow']
             WHEN state = 'Partially Paid' THEN ['Partial Payment Outstanding', 'Amber']
             WHEN state = 'In Review' THEN ['Invoice In Review', 'Amber']
             WHEN state = 'Blocked' THEN ['Blocked Invoice', 'Red']
             ELSE ['', ''] END AS issue
    FROM flagged
)
SELECT * EXCLUDE (snapshot, discount_usd, amount_before, posted_before, state, unsettled, issue),
    issue[1] <> '' AS is_exception,
    issue[1] AS issue_type,
    issue[2] AS urgency_level,
    coalesce(list_position(['Red', 'Amber', 'Yellow'], issue[2]), 9)::INT AS urgency_sort,
    if(unsettled, snapshot - posting_date, NULL)::INT AS days_open_as_of_snapshot
FROM labelled
