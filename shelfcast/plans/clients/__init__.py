"""Jobs for analysing client names and maintaining the keyword rules that classify them."""
