-- The stock codes that are not merchandise.
SELECT unnest(['POST', 'D', 'M', 'BANK CHARGES', 'PADS', 'DOT', 'AMAZONFEE', 'S']) AS code
