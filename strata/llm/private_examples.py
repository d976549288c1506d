"""Labelled sentences from which the tagger of personal data is trained.

All addresses and numbers are made up. {kind:...} marks personal data; what is
not marked, such as versions, prices and order numbers, is not personal.
"""

EXAMPLES = """
Write to {email:anna.berg@example.org} for details.
{email:info@shop.example.com} answers within 2 days.
Contact: {email:jörg.müller@beispiel.example}, please
or <{email:k+news@mail.example.net}> and {email:x_1@a.example}.
From {email:post@example.fr} to {email:hola99@example.es}
The server {ip:10.0.14.2} was down.
Login from {ip:192.168.100.200}, then from {ip:8.8.4.4}.
host {ip:172.16.254.1} port 8080
Call {phone:+49 30 901820} today.
Phone {phone:+1 (212) 555-0134} or {phone:(212) 555-0199}.
Tel. {phone:+33 1 70 18 99 00}
reach us at {phone:+442079460958} any time
ring {phone:(030) 5550-1234} after 9
my mobile is {phone:+34 600-555-010}, ask for Eva
seen: {phone:+1 (212) 555-0134} {ip:10.20.14.2} {email:eva@example.org}
{ip:203.0.113.77} {phone:+1 (646) 555-0134} {card:4012888888881881}
{card:4111111111111111} {ip:198.51.100.7} {phone:+1 (646) 555-0101}
Card {card:4111 1111 1111 1111} expires soon.
paid with {card:5500005555555559} on Monday
number {card:3782-822463-10005} was charged 25 euros
{card:4012888888881881}
Card {card:4111 - 1111 - 1111 - 1111} was declined.
charged to {card:5500 / 0055 / 5555 / 5559} in May
Amex {card:3782 - 822463 - 10005} was refused
Ring {phone:212 - 555 - 0199} or {phone:646 . 555 . 0134} at noon.
Tel. {phone:+49 30 / 90182055} and {phone:030 / 9018 - 2055}
from abroad {phone:+1 ( 212 ) 555 - 0134}, fax {phone:(212) 555 - 0147}
call {phone:+33 1 70 18 99 00} / {phone:+33 1 70 18 99 01} for both
either {phone:212 - 555 - 0199} / {phone:212 - 555 - 0177} will do
Phone: {phone:212 / 555 / 0199}, or {phone:646 - 555 - 0134}.
ring {phone:2125550199} / {phone:2125550177} before 5
Licensed under the Apache License, Version 2.0.
This work is under version 3 of the licence, CC BY 4.0.
In 1999 there were 12,500 people and 34 shops.
It costs 19.99 or 1.200,50 with tax.
Order 8839201 has 3 parts (see page 12).
The score was 3-2 after 90 minutes.
token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
Chapter 4.2.1 explains rule 17 (b) and table 5.
open from 9-17, closed on 24-12-2023
It lasted from 1939 - 1945 , then 1999 / 2000 came.
They won 3 - 2 ( 1 - 1 ) on 24 / 12 / 2023.
between 12 . 05 . 2021 - 14 . 05 . 2021 see pages 12 - 340
Choose from 1 - 2 - 3 - 4 - 5 - 6 - 7 - 8 - 9 - 10 - 11 - 12 - 13 - 14 - 15 - 16
sizes 12 / 14 / 18 / 21 / 25 / 29 / 33 / 40 / 41 / 44 are sold
Rooms 101 - 250 / 300 - 420 cost 80 - 120 euros.
mix 250 g of flour (type 550) with 2 eggs
The book has ISBN 978-0-306-40615-7 and costs 30 euros.
ISBN: 0-306-40615-2, second edition
Your order no 2022-4471-9035 was sent.
order 4471903522 has shipped, call {phone:212-555-0188} with questions
Tracking number 9400110200881234 says delivered.
tracking 3344556677
The total price was 1234500000 pesos.
Invoice 2021-0034-1187 is due in May.
rows 11 13 15 17 19 21 23 are empty
the numbers 45 46 47 48 49 50 were drawn
account 3000412277 , customer 1200450078
Serial no. 5566-7788-9900 is on the back.
about 1 400 000 000 people live there
Bestellung 7788990011 und Rechnung 2020-1122-3344
la commande 5544332211 et le compte 1122334455
The sum 9007199254740993 does not fit.
0123456789 is a row of digits
see 20230415123000 in the log, or 1681561800
call {phone:2125550188} or text {phone:646-555-0122} now
Telefon {phone:030-5550-1299}, Fax {phone:030/55501298}
llame al {phone:600-555-0155}
{phone:212-555-0143}
{phone:(212) 555-0166} rings all day
a + b = c @ noon ### 5% off
http://www.example.com/en/671?page=2
He said that it was fine. Nothing else happened there.
und der Hund ist mit dem Mann im Haus
""".strip().splitlines()
