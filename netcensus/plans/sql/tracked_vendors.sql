-- The tracked vendors as the registry spells them.
SELECT unnest(['ARRIS Group, Inc.', 'Cisco Systems, Inc', 'Technicolor CH USA Inc.']) AS vendor
