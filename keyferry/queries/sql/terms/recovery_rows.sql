SELECT * FROM recovery_live
