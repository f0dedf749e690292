SELECT * FROM (VALUES
    ('customers', NULL),
    ('subscriptions', 'customers'),
    ('invoices', 'subscriptions'),
    ('usage_events', 'customers'),
    ('support_tickets', 'customers')) AS t (table_name, parent)
