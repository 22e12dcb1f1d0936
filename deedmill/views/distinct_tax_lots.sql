SELECT DISTINCT * REPLACE (borocode AS borough) FROM tax_lots
