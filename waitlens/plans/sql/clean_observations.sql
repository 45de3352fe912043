-- with: obs zones clean
SELECT * FROM clean
