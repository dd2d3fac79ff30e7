"""Column helpers: filters, money, ERP field rules and text similarity."""
